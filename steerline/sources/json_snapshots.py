"""Validate raw JSON responses and extract their records.

All functions take batch or streaming file rows with a ``body`` column and pass the other columns through.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steerline.functions.text import parse_as
from steerline.schema import MESSAGE_KEY, POSITION_FIELDS, POSITION_TYPES, RECORDS_KEY

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMPED_NAME_PATTERN = r"\Abrt_(\d{14})\.json\z"

_TEXT_FIELDS = [
    name for name, data_type in POSITION_TYPES.items() if data_type == "string"
]

# Spark parses an unquoted number with a fraction or exponent as a double, and -0 as 0. To preserve the original
# text, such numbers are quoted and wrapped in this marker, a noncharacter that Unicode reserves for internal use.
_NUMBER_MARKER = "\ufdd0"
_NEXT_INEXACT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9]\d*+)(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
_MARKED_NUMBER = rf'"?{_NUMBER_MARKER}([-+.\deE]++){_NUMBER_MARKER}"?'
_LONG_FIX_TIME = r'"datahora"\s*+:\s*+-?[\d.]{17}'

# Spark also reserializes nested values, so they are extracted from the body as strings prefixed with a second marker.
_RAW_MARKER = "\ufdd1"
_MAX_NESTING_DEPTH = 48
_NO_BRACKETS = r'[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+"'
_NESTED = reduce(
    lambda inner, _: rf"[\[{{](?:{_NO_BRACKETS}|{inner})*+[\]}}]",
    range(_MAX_NESTING_DEPTH),
    "(?!)",
)


def is_snapshot_name() -> Column:
    """Check that the file name denotes a completed JSON snapshot, not a ``.json.tmp`` or unrelated file."""
    return F.col("file_name").endswith(".json")


def has_timestamped_name() -> Column:
    """Check that the file is named ``brt_`` plus 14 digits, so that names sort by capture time."""
    return F.col("file_name").rlike(_TIMESTAMPED_NAME_PATTERN)


def capture_time() -> Column:
    """Parse the UTC timestamp from a name like ``brt_20250316080002.json``; null for other names or invalid times."""
    digits = F.regexp_extract("file_name", _TIMESTAMPED_NAME_PATTERN, 1)
    timestamp = F.try_to_timestamp(
        F.concat(digits, F.lit("Z")), F.lit("yyyyMMddHHmmssX")
    )
    return F.when((digits != "") & ~digits.startswith("0000"), timestamp)


def _needs_exact_parse(records: Column, fields: Sequence[str]) -> Column:
    """Check if the fast path may have altered a value: ``3E1`` to 30.0, a timestamp's last digit, or nested JSON."""

    def any_field_matches(
        names: Sequence[str], predicate: Callable[[Column], Column]
    ) -> Column:
        selected = [name for name in names if name in fields]
        return F.exists(
            records,
            lambda record: reduce(
                or_, (predicate(record[name]) for name in selected), F.lit(False)
            ),
        )

    def is_fraction_or_nested(text: Column) -> Column:
        return (
            (text.contains(".") & ~text.contains(" "))
            | text.startswith("[")
            | text.startswith("{")
        )

    body = F.col("body")
    return (
        any_field_matches(_TEXT_FIELDS, is_fraction_or_nested)
        | (
            body.contains("-0")
            & any_field_matches(_TEXT_FIELDS, lambda text: text == "0")
        )
        | (
            body.rlike(r"[eE]\+?\d{3}")
            & any_field_matches(fields, lambda text: text.contains('Infinity"'))
        )
        | any_field_matches(
            ["datahora"], lambda text: text.contains(".") & ~text.endswith("E12")
        )
        | body.rlike(_LONG_FIX_TIME)
    )


def _strip_markers(text: Column) -> Column:
    unmarked = F.when(
        text.contains(_NUMBER_MARKER), F.regexp_replace(text, _MARKED_NUMBER, "$1")
    ).otherwise(text)
    return F.when(text.startswith(_RAW_MARKER), F.substr(text, F.lit(2))).otherwise(
        unmarked
    )


def _mark_numbers(text: Column) -> Column:
    return F.regexp_replace(
        text, _NEXT_INEXACT_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def _mark_nested_values(container: Column) -> Column:
    """Replace each nested value in a JSON object or array with a marker-prefixed string of its raw text."""

    def mark_token(token: Column, index: Column) -> Column:
        as_string = F.btrim(
            F.to_json(F.array(F.concat(F.lit(_RAW_MARKER), token))), F.lit("[]")
        )
        return F.when(
            (index > 0) & (token.startswith("[") | token.startswith("{")), as_string
        ).otherwise(token)

    tokens = F.regexp_extract_all(
        container, F.lit(rf"\A\s*+.|(?:{_NO_BRACKETS})++|{_NESTED}|."), 0
    )
    return F.array_join(F.transform(tokens, mark_token), "")


def _extract_raw_objects() -> Column:
    """Extract the raw text of each object in the records array, with its numbers and nested values marked."""
    array = F.from_json(_mark_nested_values(F.col("body")), f"{RECORDS_KEY} string")[
        RECORDS_KEY
    ]
    elements = F.from_json(
        _mark_nested_values(
            F.regexp_substr(array, F.lit(rf"(?s)(?<=\A{_RAW_MARKER})\[.*"))
        ),
        "array<string>",
    )
    objects = F.transform(
        elements,
        lambda text: F.when(
            text.startswith(f"{_RAW_MARKER}{{"), F.substr(text, F.lit(2))
        ),
    )
    return F.transform(objects, lambda text: _mark_numbers(_mark_nested_values(text)))


def _reserialize_objects() -> Column:
    """Like :func:`_extract_raw_objects`, but mark only numbers. Used for bodies with no nesting or excessive nesting.

    When parsed as a string, an object is indistinguishable from a string containing one. To tell them apart,
    parse a second copy of the body in which no string starts with a brace.
    """

    def parse_elements(body: Column) -> Column:
        return F.from_json(body, f"{RECORDS_KEY} array<string>", _STRICT_JSON_OPTIONS)[
            RECORDS_KEY
        ]

    elements = parse_elements(_mark_numbers(F.col("body")))
    type_probes = parse_elements(F.regexp_replace("body", r'"(?=\{|\\u007[bB])', '" '))
    return F.zip_with(
        elements, type_probes, lambda text, probe: F.when(probe.startswith("{"), text)
    )


def _parse_exact_records(record_type: str, fields: Sequence[str]) -> Column:
    """Parse records on the slow path, preserving each value's original text. Non-object elements become null."""

    def unmark_record(record: Column) -> Column:
        if not fields:
            return F.transform_values(record, lambda _, text: _strip_markers(text))
        return F.when(
            record.isNotNull(),
            F.struct(*(_strip_markers(record[name]).alias(name) for name in fields)),
        )

    has_nested = (F.regexp_count("body", F.lit(r":\s*+[\[{]")) > 1) & F.col(
        "body"
    ).rlike(rf"\A\s*+{_NESTED}")
    objects = F.when(has_nested, _extract_raw_objects()).otherwise(
        _reserialize_objects()
    )
    return F.transform(
        F.transform(objects, lambda text: F.from_json(text, record_type)), unmark_record
    )


def _parse(
    files: DataFrame, record_type: str, fields: Sequence[str] = (), exact: bool = False
) -> DataFrame:
    """Add ``well_formed``, ``message`` and ``records``, which is null unless the records key holds an array.

    ``from_json`` ignores anything after the first value, so the body is wrapped in an array and followed
    by a sentinel element that is only reached if there is no trailing content. The result goes
    through a generator expression so that downstream filters do not parse the body again.
    """
    document_type = (
        f"struct<{RECORDS_KEY} array<{record_type}>, {MESSAGE_KEY} variant, _end int>"
    )
    body_size = F.octet_length("body")
    wrapped = F.concat(
        F.lit("["), "body", F.lit(',{"_end":'), body_size.cast("string"), F.lit("}]")
    )
    parsed_df = files.withColumn(
        "_parts",
        F.explode_outer(
            F.array(
                F.from_json(wrapped, f"array<{document_type}>", _STRICT_JSON_OPTIONS)
            )
        ),
    )

    document = F.get("_parts", 0)
    sentinel = F.get("_parts", 1)
    well_formed = F.coalesce(
        document.isNotNull() & (sentinel["_end"] == body_size), F.lit(False)
    )
    message = document[MESSAGE_KEY]
    fast_records = document[RECORDS_KEY]
    needs_exact = (
        F.lit(True)
        if exact
        else fast_records.isNull() | _needs_exact_parse(fast_records, fields)
    )
    records = F.when(needs_exact, _parse_exact_records(record_type, fields)).otherwise(
        fast_records
    )
    return parsed_df.withColumns(
        {
            "well_formed": well_formed,
            "message": F.when(
                well_formed & (F.schema_of_variant(message) == "STRING"),
                message.cast("string"),
            ),
            "records": F.when(well_formed, records),
        }
    ).drop("_parts")


def parse_documents(
    files: DataFrame, fields: Sequence[str] = POSITION_FIELDS
) -> DataFrame:
    """Parse each body as a single JSON document. Malformed input never fails the job.

    Adds ``well_formed``, true for exactly one JSON object; ``message``, the feed's error text; and
    ``records``, the given fields of each record as raw text, null for error responses.
    """
    return _parse(
        files, "struct<" + ", ".join(f"{name} string" for name in fields) + ">", fields
    )


def skip_error_snapshots(documents_df: DataFrame) -> DataFrame:
    """Keep the parsed documents that contain a records array, even an empty one."""
    return documents_df.filter(F.col("records").isNotNull())


def explode_records(documents_df: DataFrame) -> DataFrame:
    """Explode parsed documents into one typed row per record, with its 1-based array index as ``record_no``."""
    fields = documents_df.schema["records"].dataType.elementType.names
    passthrough_cols = [
        name
        for name in documents_df.columns
        if name not in ("body", "well_formed", "message", "records")
    ]
    return (
        documents_df.select(
            *passthrough_cols, F.posexplode_outer("records").alias("_place", "_record")
        )
        .filter(F.col("_record").isNotNull())
        .select(
            *passthrough_cols,
            (F.col("_place") + 1).alias("record_no"),
            *(
                parse_as(F.col("_record")[name], POSITION_TYPES[name]).alias(name)
                for name in fields
            ),
        )
    )


def json_records(
    files: DataFrame, fields: Sequence[str] = POSITION_FIELDS
) -> DataFrame:
    """Return the typed records of all valid snapshots."""
    return explode_records(parse_documents(files, fields))


def classify_snapshots(files: DataFrame) -> DataFrame:
    """Add each file's ``status``, ``n_records``, ``message`` and ``captured_at``.

    The status is ``ignored`` for a name not ending in ``.json``, ``invalid`` for a malformed body, ``ok``
    or ``empty`` for a records array with or without elements, and ``error`` for any other object.
    """
    record_count = F.array_size("records")
    status = (
        F.when(~is_snapshot_name(), "ignored")
        .when(~F.col("well_formed"), "invalid")
        .when(record_count > 0, "ok")
        .when(record_count == 0, "empty")
        .otherwise("error")
    )
    return (
        parse_documents(files, POSITION_FIELDS[:1])
        .withColumns(
            {
                "status": status,
                "n_records": F.when(status == "ok", record_count).otherwise(0),
                "message": F.when(is_snapshot_name(), F.col("message")),
                "captured_at": capture_time(),
            }
        )
        .drop("well_formed", "records")
    )


def _deduplicate_keys(record: Column) -> Column:
    entries = F.map_entries(record)
    keys = F.map_keys(record)
    last_entry_per_key = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        last_entry_per_key
    )


def json_records_with_extras(files: DataFrame) -> DataFrame:
    """Like :func:`json_records`, plus ``extra``: a string map of all other keys with non-empty values."""
    passthrough_cols = [name for name in files.columns if name != "body"]
    non_empty = F.filter(
        _deduplicate_keys(F.col("_record")), lambda entry: entry["value"] != ""
    )
    records_df = (
        _parse(files, "map<string, string>", exact=True)
        .select(
            *passthrough_cols, F.posexplode_outer("records").alias("_place", "_record")
        )
        .filter(F.col("_record").isNotNull())
        .select(
            *passthrough_cols,
            (F.col("_place") + 1).alias("record_no"),
            F.map_from_entries(non_empty).alias("_values"),
        )
    )
    return records_df.select(
        *passthrough_cols,
        "record_no",
        *(
            parse_as(F.col("_values")[name], data_type).alias(name)
            for name, data_type in POSITION_TYPES.items()
        ),
        F.map_filter("_values", lambda key, _: ~key.isin(*POSITION_FIELDS)).alias(
            "extra"
        ),
    )


def count_files_per_key(files: DataFrame) -> DataFrame:
    """Return each record ``key`` with ``n_files``, the number of files that contain it."""
    keys = F.array_distinct(
        F.flatten(F.transform(F.array_compact("records"), F.map_keys))
    )
    keys_df = _parse(files.select("body"), "map<string, string>").select(
        F.explode(keys).alias("key")
    )
    return keys_df.groupBy("key").agg(F.count("*").alias("n_files"))


def profile_record_keys(files: DataFrame) -> DataFrame:
    """Count occurrences and null values per feed and record key.

    ``n_files_not_first`` counts the files in which a header inferred from the first record would miss the key.
    """
    objects = F.array_compact("records")
    entries_df = (
        _parse(files.select("feed_id", "file_id", "body"), "map<string, string>")
        .select(
            "feed_id", "file_id", F.posexplode_outer(objects).alias("place", "record")
        )
        .select(
            "feed_id", "file_id", "place", F.inline(_deduplicate_keys(F.col("record")))
        )
    )
    file_stats_df = entries_df.groupBy(
        "feed_id", "file_id", F.col("key").alias("field")
    ).agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("place").alias("first"),
    )
    return file_stats_df.groupBy("feed_id", "field").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_null").alias("n_null"),
        F.count("*").alias("n_files"),
        F.count_if(F.col("first") > 0).alias("n_files_not_first"),
    )
