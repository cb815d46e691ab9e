"""Entry point for ``python -m steerline``."""

from steerline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
