"""Template mining for rejected log lines, to show which parser rule would recover the most lines.

Known value types are masked by regex. Other variable parts are detected by frequency, as in
Vaarandi's log clustering (2003): words that occur in few lines are replaced with wildcards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultmart.operators.joins import Lookup
from faultmart.operators.log_parser import split_at_record_starts
from faultmart.sources.scratch import materialize

# Patterns for variable fields and their placeholders, most specific first. Date field order and
# time precision remain visible after masking, since they may be why the line was rejected.
_MASKS = (
    (r"\b(?:0x)?(?=\d*+[a-fA-F])[0-9a-fA-F]{16,}+\b", "<HEX>"),
    (r"(?<!\d)\d{4}[-/]\d\d?[-/]\d\d?(?: \d\d?:\d\d?:\d\d?)?(?!\d)", "<DATE>"),
    (r"(?<!\d)\d\d?[-/.]\d\d?[-/.]\d{4}(?!\d)", "<DATE_YEAR_LAST>"),
    (r"(?<!\d)\d\d?:\d\d?:\d\d?(?!\d)", "<TIME>"),
    (r"(?<![\d.])-?\d{17,}+(?:\.\d++)?", "<HUGE>"),
    (r"(?:(?<![\w>])-)?\d++(?:\.\d*+)?|(?<=\s)err(?=[,)])", "<NUM>"),
    (r"\p{Nd}++", "<NON_ASCII_NUM>"),
    (r"(?<=\]\s)(?:ERROR|WARNING)\b", "<LEVEL>"),
)

# A valid line after masking. A rejected line that is a proper prefix of it was truncated.
_VALID_RECORD_TEMPLATE = (
    "[<DATE>]\t<LEVEL>\tsensor[<NUM>]:\t(temperature\t<NUM>, vibration\t<NUM>)"
)
# Truncation inside a timestamp, log level or reading leaves a partial value at the end.
_TRUNCATED_TIME_PATTERN = r"\A\[(?:<DATE> )?(?:<NUM>[-/:]?){0,2}\z"
_TRUNCATED_VALUE_PATTERN = r"(?<=\t)(?:[A-Z]++|-|err?|e)\z"

# Matches a placeholder, a word or a separator; an empty template yields one empty token.
_TOKEN_PATTERN = r"<[A-Z_]++>|\p{L}++|<?[^<\p{L}]*+"
_WORD_PATTERN = r"\A\p{L}"
_WILDCARD_RUN_PATTERN = r"<\*>(?:[^<\p{L}]*+<\*>)++"


def extract_line_templates(rejected: DataFrame, min_support: int = 3) -> DataFrame:
    """Group rejected lines by `reason` and `template`, most frequent first, with an example.

    Words that occur in fewer than `min_support` lines become `<*>`. Records concatenated on one
    line are masked individually and their templates deduplicated, so lines with two and two
    hundred records share a template. The example is the template's shortest line, in full.
    """
    lines = rejected.select(
        "reason",
        F.transform(
            F.transform(split_at_record_starts("value"), _mask_variables), _named
        ).alias("shapes"),
        F.lit(1).alias("lines"),
        F.col("run_date").alias("first_run_date"),
        F.col("run_date").alias("last_run_date"),
        F.col("value").alias("example"),
    )
    distinct_shapes = F.array_distinct("shapes")
    repeat_suffix = F.when(
        F.size(distinct_shapes) < F.size("shapes"), " ..."
    ).otherwise("")
    masked = _aggregate_templates(
        lines.withColumn(
            "template", F.concat(F.array_join(distinct_shapes, ""), repeat_suffix)
        )
    )
    masked = materialize(
        masked.withColumn("id", F.sha2(F.concat("reason", "template"), 256))
    )
    generalized = masked.drop("template").join(
        _mask_rare_words(masked, min_support), "id"
    )
    return _aggregate_templates(generalized).orderBy(
        F.desc("lines"), "reason", "template"
    )


def _aggregate_templates(lines: DataFrame) -> DataFrame:
    return lines.groupBy("reason", "template").agg(
        F.sum("lines").alias("lines"),
        F.min("first_run_date").alias("first_run_date"),
        F.max("last_run_date").alias("last_run_date"),
        F.min(F.struct(F.length("example"), "example"))["example"].alias("example"),
    )


def _mask_variables(piece: Column) -> Column:
    for pattern, placeholder in _MASKS:
        piece = F.regexp_replace(piece, pattern, placeholder)
    return piece


def _named(shape: Column) -> Column:
    prefix = F.regexp_replace(shape, _TRUNCATED_VALUE_PATTERN, "")
    is_truncated = shape.rlike(_TRUNCATED_TIME_PATTERN) | F.lit(
        _VALID_RECORD_TEMPLATE
    ).startswith(prefix)
    return (
        F.when(shape == _VALID_RECORD_TEMPLATE, "<RECORD>")
        .when((shape != "") & is_truncated, "<CUT_RECORD>")
        .otherwise(shape)
    )


def _mask_rare_words(templates: DataFrame, min_support: int) -> DataFrame:
    """Return each template's `id` and text, with each run of rare words replaced by one `<*>`."""
    tokens = templates.select(
        "id",
        "lines",
        F.posexplode(F.regexp_extract_all("template", F.lit(_TOKEN_PATTERN), 0)),
    ).toDF("id", "lines", "place", "token")
    rare_words = (
        tokens.filter(F.col("token").rlike(_WORD_PATTERN))
        .dropDuplicates(["id", "lines", "token"])
        .groupBy("token")
        .agg(F.sum("lines").alias("support"))
        .filter(F.col("support") < min_support)
        .select("token", F.lit("<*>").alias("placeholder"))
    )
    indexed_token = F.struct("place", F.coalesce("placeholder", "token").alias("token"))
    text = F.array_join(F.sort_array(F.collect_list(indexed_token))["token"], "")
    return (
        Lookup(rare_words, "token")
        .join_to(tokens, "left")
        .groupBy("id")
        .agg(F.regexp_replace(text, _WILDCARD_RUN_PATTERN, "<*>").alias("template"))
    )
