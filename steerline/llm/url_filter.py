"""Allow and block rules over URLs, with built-in functions only.

Every rule becomes a regular expression and is filed under the one of its literal tokens that the fewest URLs have.
A URL's tokens fetch the rules filed under them, and only those run, so the cost does not follow URLs times rules.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.llm.frames import with_lookup_columns, store

# Pages that are of no use as training text: adult, gambling and spam sites, accounts, shops' carts and adverts.
JUNK_PATTERNS = (
    "^porn^",
    "^xxx^",
    "^casino^",
    "^viagra^",
    "^spam^",
    "^link-farm^",
    "/wp-login.php",
    "/wp-admin/",
    "/login^",
    "/cart^",
    "/checkout^",
    "||ads.",
    "/ads/*/banner^",
    "^sessionid=",
)

# Rules without a whole literal token are filed under this one, which every URL has.
_ANY_TOKEN = ""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return _ascii_lower(_extract_url_part(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def _extract_match_target(url: Column) -> Column:
    """Host, path and query: the text that rules are matched against."""
    return F.concat(extract_host(url), _extract_url_part(url, r"://[^/?#]*([^#]*)"))


def _escape_regex(text: Column, but: str = "") -> Column:
    return F.regexp_replace(text, rf"([\p{{Punct}}&&[^_{but}]])", r"\\$1")


def _compile_rules(
    rules: DataFrame, name: Column, is_site: bool, regex: Column, literal: Column
) -> DataFrame:
    """A token counts as literal only if no wildcard, written ``*`` in ``literal``, touches it."""
    tokens = F.regexp_extract_all(
        _ascii_lower(literal), F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0
    )
    return rules.filter(
        name.isNotNull() & F.col("action").isin("allow", "block")
    ).select(
        F.lit(is_site).alias("is_site"),
        name.alias("name"),
        "action",
        regex.alias("regex"),
        F.when(F.size(tokens) > 0, F.array_distinct(tokens))
        .otherwise(F.array(F.lit(_ANY_TOKEN)))
        .alias("tokens"),
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rules (``action``, ``host``, ``path``) that fit a host and its subdomains if the path starts so.

    A null or empty path fits every path. Rules without a host, or with an action other than ``allow`` and
    ``block``, are ignored.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        F.lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    literal = F.concat(host, F.lit("/"), path, F.lit("*"))
    return _compile_rules(
        rules.filter(host != ""), F.concat(host, path), True, regex, literal
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rules (``action``, ``pattern``) that fit anywhere in host, path and query, whatever the case of A-Z.

    ``*`` stands for any text, and ``^`` for a character that is no letter or digit, or for either end. A leading
    ``||`` ties a pattern to the start of the host or of one of its labels, a leading ``|`` to the very start and
    a trailing ``|`` to the very end. Null and empty patterns and unknown actions are ignored.
    """
    pattern = F.col("pattern")
    body = F.regexp_replace(pattern, r"\A\|\|?|\|\z", "")
    start = (
        F.when(pattern.startswith("||"), r"\A(?:[^/?]*\.)?")
        .when(pattern.startswith("|"), r"\A")
        .otherwise("")
    )
    end = F.when(pattern.endswith("|"), r"\z").otherwise("")
    middle = F.replace(
        _escape_regex(body, but=r"*\^"), F.lit("^"), F.lit(r"(?:[^a-z0-9]|\A|\z)")
    )
    regex = F.concat(
        F.lit("(?is)"), start, F.replace(middle, F.lit("*"), F.lit(".*")), end
    )
    before, after = (
        F.when(anchor == "", "*").otherwise("/") for anchor in (start, end)
    )
    return _compile_rules(
        rules.filter(body != ""), pattern, False, regex, F.concat(before, body, after)
    )


def _index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    options = store(
        rules.withColumn("token", F.explode("tokens")).drop("tokens"), "rules"
    )
    uses = url_tokens.join(options, "token", "left_semi").groupBy("token").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    filed = options.join(uses, "token", "left").groupBy(
        "is_site", "name", "action", "regex"
    )
    return store(filed.agg(F.min_by("token", rarity).alias("token")), "rule-index")


def filter_urls(
    pages: DataFrame, rules: DataFrame, otherwise: str = "allow"
) -> DataFrame:
    """The pages with their ``url``'s ``host`` and ``path``, and the ``verdict`` of the rules on it.

    ``rules`` is any union of :func:`site_rules` and :func:`pattern_rules`. A site rule that fits goes before all
    patterns and is named in ``rule``; else a pattern that fits is named in ``pattern``. The longest of a kind wins, and
    ``block`` wins a tie. Where nothing fits, as for a null URL or one without ``://``, the verdict is ``otherwise``.
    Every row stays, and equal URLs are judged once. The rules are stored and joined, so they are broadcast only if they
    measure small. Columns with the names of the added ones are replaced, and an empty table stays empty.
    """
    address = _extract_match_target(F.col("url"))
    tokens = F.array_union(
        F.split(_ascii_lower(F.col("address")), "[^a-z0-9]+"),
        F.array(F.lit(_ANY_TOKEN)),
    )
    addresses = store(
        pages.select(address.alias("address"))
        .filter(F.col("address") != "")
        .distinct(),
        "addresses",
    )
    url_tokens = addresses.withColumn("token", F.explode(tokens))
    precedence = F.struct("is_site", F.length("name").alias("length"), "action", "name")
    winners = (
        url_tokens.join(_index_by_rarest_token(rules, url_tokens), "token")
        .filter(F.rlike("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
        .select("address", "winner.*")
    )
    return with_lookup_columns(
        pages,
        winners,
        {"address": address},
        lambda winner: {
            "host": extract_host(F.col("url")),
            "path": extract_path(F.col("url")),
            "rule": F.when(winner["is_site"], winner["name"]),
            "verdict": F.coalesce(winner["action"], F.lit(otherwise)),
            "pattern": F.when(~winner["is_site"], winner["name"]),
        },
    )
