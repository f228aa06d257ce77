"""Conversations of typed content parts, flattened into ChatML text with SQL functions alone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A content part. `type` is text, image, audio or document; each uses only some of the fields.
PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_SEGMENT = 1024

_ATTACHMENT_SCHEMA = "struct<type:string,uri:string,tokens:bigint>"
_TURN_PATTERN = rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"


def escape(text: Column) -> Column:
    r"""Disarm control strings: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def text_parts(text: Column) -> Column:
    """The `parts` of a turn that holds nothing but this text."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Flattens each type of part into a piece of text, and says what an attachment expands to.

    A size that is missing or makes no sense counts as one unit. Override a method to suit a model
    that counts otherwise.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """The piece for a part of any type. A null or unknown type is read as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """The text itself, escaped."""
        return _make_piece(escape(F.coalesce(part["text"], F.lit(""))), spoken=True)

    def visit_image(self, part: Column) -> Column:
        """A placeholder for one token per square patch."""
        across, down = (
            _ceil_units(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return placeholder(part, across * down)

    def visit_audio(self, part: Column) -> Column:
        """A placeholder for tokens at a fixed rate."""
        return placeholder(part, _ceil_units(part["seconds"] * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """A placeholder for a fixed number of tokens per page."""
        return placeholder(part, _ceil_units(part["pages"]) * self.tokens_per_page)


def placeholder(part: Column, tokens: Column) -> Column:
    """The piece `<|type|>`, for an attachment that a model expands to so many tokens."""
    attachment = F.struct(part["type"], part["uri"], tokens)
    return _make_piece(
        F.concat(F.lit("<|"), part["type"], F.lit("|>")), attachment=attachment
    )


def _make_piece(
    text: Column, spoken: bool = False, attachment: Column | None = None
) -> Column:
    return F.struct(
        text.alias("text"),
        F.lit(spoken).alias("spoken"),
        F.lit(attachment).cast(_ATTACHMENT_SCHEMA).alias("attachment"),
    )


def _ceil_units(amount: Column) -> Column:
    return F.greatest(F.ceil(amount).try_cast("int"), F.lit(1)).cast("long")


def _collect_ordered(key: str, value: Column) -> Column:
    """The group's non-null values as an array, ordered by the key."""
    keyed = F.when(value.isNotNull(), F.struct(key, value.alias("value")))
    return F.sort_array(F.collect_list(keyed))["value"]


def segment_of_turn(turns_per_segment: int = TURNS_PER_SEGMENT) -> Column:
    """The `segment` of its conversation that a turn is formatted in."""
    return F.expr(f"turn DIV {turns_per_segment} AS segment")


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format turns of `conv_id`, `turn`, `role` and `parts`, an array of `PART`.

    A turn becomes `<|im_start|>role`, a line for each part, and `<|im_end|>`. The result has a row
    per conversation and `segment`, a range of `turns_per_segment` turn numbers, so that an endless
    conversation is spread over tasks. Its segments, joined in order, are its whole text.

    Each row has `n_turns`, `text`, `loss_spans` (`start` and `length` of each text part of the
    trained role, in code points from 0), `attachments` (`start` of the placeholder, `type`, `uri`
    and `tokens`, in order) and their sum `attachment_tokens`.

    Null roles, texts and part lists are empty. Turns without a number come last, in the null
    segment. Turns with the same number all stay, ordered by role and content. Turns without a
    `conv_id` form one conversation. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    within = Window.partitionBy("conv_id", "segment")
    numbered = turns.select(
        "conv_id",
        segment_of_turn(turns_per_segment),
        "turn",
        role.alias("role"),
        "parts",
    ).withColumn(
        "number",
        F.row_number().over(within.orderBy(F.asc_nulls_last("turn"), "role", "parts")),
    )

    opening = _make_piece(
        F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    )
    lines = F.transform(
        F.coalesce("parts", F.array()),
        lambda part, index: F.array(
            _make_piece(F.when(index > 0, "\n").otherwise("")), visitor.visit(part)
        ),
    )
    layout = F.concat(
        F.array(opening), F.flatten(lines), F.array(_make_piece(F.lit(f"{TURN_END}\n")))
    )
    length = F.length("piece.text").cast("long")
    pieces = numbered.select(
        "conv_id",
        "segment",
        "number",
        "role",
        F.posexplode(layout).alias("index", "piece"),
    ).withColumn(
        "start", F.sum(length).over(within.orderBy("number", "index")) - length
    )

    trained = F.col("piece.spoken") & (F.col("role") == trained_role)
    span = F.when(trained, F.struct("start", length.alias("length")))
    attachment = F.col("piece.attachment")
    details = (attachment[name].alias(name) for name in ("type", "uri", "tokens"))
    reference = F.struct("start", *details)
    return pieces.groupBy("conv_id", "segment").agg(
        F.max("number").cast("long").alias("n_turns"),
        F.array_join(_collect_ordered("start", F.col("piece.text")), "").alias("text"),
        _collect_ordered("start", span).alias("loss_spans"),
        _collect_ordered("start", F.when(attachment.isNotNull(), reference)).alias(
            "attachments"
        ),
        F.zeroifnull(F.sum(attachment["tokens"])).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """The `role` and the unescaped `content` of each turn in a formatted text."""

    def parsed(turn: Column) -> Column:
        halves = F.split(turn, "\n", 2)
        return F.struct(
            F.url_decode(halves[0]).alias("role"), unescape(halves[1]).alias("content")
        )

    return F.transform(F.regexp_extract_all(text, F.lit(_TURN_PATTERN), 1), parsed)


def extract_masked_texts(text: Column, spans: Column) -> Column:
    """The unescaped text under each span of the loss mask."""
    return F.transform(
        spans,
        lambda span: unescape(F.substring(text, span["start"] + 1, span["length"])),
    )
