"""Chat transcripts as training texts, with Spark expressions only.

A conversation becomes one text. Neighbouring turns of one role share a block::

    <turn user>
    first message
    <next>
    second message
    </turn>

Where a message itself holds ``<turn ``, ``</turn>`` or ``<next>``, a backslash
goes in front (one more if backslashes are there already), so the text can be
read back exactly. ``loss_spans`` marks the characters to learn from: the
messages of the trained role, without the marks between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKS = r"\\*(?:<turn |</turn>|<next>)"
_END = "\n</turn>\n"
_NEXT = "\n<next>\n"
#: Long arrays and texts are worked on in pieces of so many elements, as each step copies or
#: rereads its piece: time then grows with the number of turns, not with its square.
STRIDE = 256


def escape(text: Column) -> Column:
    """``text`` with its control strings disarmed."""
    return F.regexp_replace(text, rf"(?<!\\)({_MARKS})", r"\\$1")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"(?<!\\)\\({_MARKS})", "$1")


def _strides(values: Column) -> Column:
    """``values`` in arrays of at most ``STRIDE``; the last one may be empty."""
    starts = F.sequence(F.lit(0), (F.size(values) / STRIDE).cast("int"))
    return F.transform(starts, lambda k: F.slice(values, k * STRIDE + 1, F.lit(STRIDE)))


def _sums_before(numbers: Column, first: Column) -> Column:
    """For each number, ``first`` and all numbers before it added up."""
    start = F.struct(first.alias("at"), F.array().cast("array<int>").alias("sums"))
    step = lambda acc, n: F.struct((acc.at + n).alias("at"), F.concat(acc.sums, F.array(acc.at)).alias("sums"))
    return F.aggregate(numbers, start, step, lambda acc: acc.sums)


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: (``id_col``, formatted, loss_spans).

    Turns go by number; ties by role, then text; turns without a number first.
    Null texts and roles count as empty. Repeated rows are repeated messages.
    A null id is a conversation of its own. loss_spans holds (start, length) in
    characters of ``formatted``. Other columns are ignored."""
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    role = lambda i: F.get("turns", i).role
    starts = sorted_turns.withColumn(
        "starts", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    )
    # Each block takes the turns from its start to the next block's.
    blocks = starts.select(
        "id",
        F.transform(
            "starts",
            lambda s, k: F.struct(
                role(s).alias("role"),
                F.slice("turns", s + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - s).alias("turns"),
            ),
        ).alias("blocks"),
    )
    part = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    plain = lambda text: part(text, F.lit(False))

    def parts(block: Column) -> Column:
        texts = F.flatten(
            F.transform(
                block.turns,
                lambda t, i: F.array(
                    plain(F.when(i > 0, F.lit(_NEXT)).otherwise(F.lit(""))),
                    part(escape(t.text), block.role == trained_role),
                ),
            )
        )
        head = F.concat(F.lit("<turn "), F.url_encode(block.role), F.lit(">\n"))
        return F.concat(F.array(plain(head)), texts, F.array(plain(F.lit(_END))))

    joined = blocks.select("id", F.flatten(F.transform("blocks", parts)).alias("parts"))
    length = lambda p: F.length(p.text)
    pieces = _strides(F.col("parts"))
    sizes = F.transform(pieces, lambda own: F.aggregate(own, F.lit(0), lambda total, p: total + length(p)))
    places = F.zip_with(pieces, _sums_before(sizes, F.lit(0)), lambda own, first: _sums_before(F.transform(own, length), first))
    spans = F.zip_with(
        "parts", F.flatten(places), lambda p, at: F.when(p.learn, F.struct(at.alias("start"), length(p).alias("length")))
    )
    return joined.select(
        F.col("id").alias(id_col), F.array_join(F.transform("parts", lambda p: p.text), "").alias("formatted"),
        F.filter(spans, lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    blocks = F.split(formatted, _END)
    whole = F.slice(blocks, 1, F.size(blocks) - 1)  # after the last mark comes nothing

    def messages(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.url_decode(F.regexp_extract(head, "^<turn (.*)>$", 1))
        body = F.substring(block, F.length(head) + 2, F.length(block))
        return F.transform(F.split(body, _NEXT), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(whole, messages))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    first = lambda own: F.get(own, F.lit(0)).start
    end = lambda own: F.element_at(own, -1).start + F.element_at(own, -1).length
    near = F.transform(
        F.filter(_strides(loss_spans), lambda own: F.size(own) > 0),
        lambda own: F.struct(
            own.alias("spans"), first(own).alias("first"),
            F.substring(formatted, first(own) + 1, end(own) - first(own)).alias("text"),
        ),
    )
    texts = lambda x: F.transform(x.spans, lambda s: unescape(F.substring(x.text, s.start - x.first + 1, s.length)))
    return F.array_join(F.transform(near, lambda x: F.array_join(texts(x), "")), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: number of turns, digests of
    turns and of the text under the loss mask, and sizes in characters."""
    back = format_chats(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted",
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
