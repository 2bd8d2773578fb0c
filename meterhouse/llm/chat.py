"""Convert chat logs to training text, dropping conversations that are prefixes of others.

A service that logs the full history with every request stores one snapshot of a conversation per turn.
Only the longest snapshot is worth training on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm.tasks import checkpoint
from meterhouse.operators.joins import broadcast_if_small, join_null_safe, join_lookup

_CHUNK_KEY = ("conv_id", "part", "slice")
# A prefix is identified by two independent 64-bit hashes.
_HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``before_role``, role, ``after_role``, text and ``after_text``. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Drop every conversation that is a prefix of another, and render the rest.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    compared in order by role and text. Among duplicate conversations, the smallest id is kept.

    Returns ``conv_id``, ``part``, ``slice``, ``n_turns``, ``text`` and ``trained_spans``: the start and
    end offsets, in code points, of each message from a trained role, including its end marker. Most
    conversations produce a single row. Very long ones are split into rows of about ``turns_per_part``
    turns, ordered by ``part`` and ``slice``, so that no task has to hold the entire conversation.

    Duplicate rows count once. Turns with the same number have an arbitrary but deterministic order,
    and those with a null number sort last, in a null part. A null text is treated as empty and a null
    role as the template's ``missing_role``. Rows with a null id form one conversation. Empty input
    produces empty output.
    """
    normalised_df = turns_df.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chunks_df = checkpoint(_chunk_turns(normalised_df, turns_per_part)).rows
    superseded_df = broadcast_if_small(
        checkpoint(_find_superseded_conversations(_prefix_hashes(chunks_df)))
    )
    return _render(
        join_null_safe(chunks_df, superseded_df, ["conv_id"], "left_anti"), template
    )


def _chunk_turns(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Chunk each conversation by turn number range, collecting each chunk into a sorted ``turns`` array.

    If repeated turn numbers make a range too large, each number becomes its own part, which is
    then sliced by the same hash that orders its turns.
    """
    part_key = ["conv_id", "part"]
    bucketed_df = turns_df.withColumn(
        "part", F.col("turn") - F.col("turn") % turns_per_part
    )
    counts_by_part = bucketed_df.groupBy(*part_key, "turn").count().groupBy(*part_key)
    part_stats_df = counts_by_part.agg(
        F.ceil(F.max("count") / turns_per_part).alias("n_slices"),
        F.sum("count").alias("size"),
    )
    skewed_parts = checkpoint(part_stats_df.filter(F.col("size") > 2 * turns_per_part))
    hash_fraction = F.shiftrightunsigned(F.xxhash64("role", "text"), 32) / float(
        1 << 32
    )
    return (
        join_lookup(bucketed_df, skewed_parts, part_key, "left")
        .groupBy(
            "conv_id",
            F.when(F.isnull("n_slices"), F.col("part"))
            .otherwise(F.col("turn"))
            .alias("part"),
            F.floor(hash_fraction * F.zeroifnull("n_slices")).alias("slice"),
        )
        .agg(
            F.array_sort(
                F.collect_set(
                    F.struct("turn", hash_fraction.alias("share"), "role", "text")
                )
            ).alias("turns")
        )
    )


def _prefix_hashes(chunks_df: DataFrame) -> DataFrame:
    """Return one row per turn, with the hashes of the conversation prefix ending there and an ``is_last`` flag.

    A prefix hash is the XOR of its turns' hashes, each of which includes the turn's position. It is
    computed as a running XOR within each chunk, so the conversation-wide window sees only one row per chunk.
    """
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy(
        F.asc_nulls_last("part"), "slice"
    ).rowsBetween(Window.unboundedPreceding, -1)
    digests_df = chunks_df.select(
        *_CHUNK_KEY, *(_turn_digests(name).alias(name) for name in _HASH_COLUMNS)
    )
    offsets_df = chunks_df.select(*_CHUNK_KEY, F.size("turns").alias("n_turns")).select(
        *_CHUNK_KEY,
        F.coalesce(F.sum("n_turns").over(preceding_window), F.lit(0)).alias(
            "first_place"
        ),
        F.sum("n_turns").over(conv_window).alias("length"),
    )
    position = F.col("first_place") + F.col("index")
    turn_hashes_df = checkpoint(
        join_null_safe(digests_df, offsets_df, _CHUNK_KEY)
        .select(
            "*", F.posexplode(F.arrays_zip(*_HASH_COLUMNS)).alias("index", "digests")
        )
        .select(
            *_CHUNK_KEY,
            "index",
            (position + 1 == F.col("length")).alias("is_last"),
            *(
                F.xxhash64(F.col("digests")[name], position).alias(name)
                for name in _HASH_COLUMNS
            ),
        )
    ).rows
    preceding_hashes_df = (
        turn_hashes_df.groupBy(*_CHUNK_KEY)
        .agg(*(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS))
        .select(
            *_CHUNK_KEY,
            F.lit(-1).alias("index"),
            *(F.bit_xor(n).over(preceding_window).alias(n) for n in _HASH_COLUMNS),
        )
    )
    running_window = (
        Window.partitionBy(*_CHUNK_KEY)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        turn_hashes_df.unionByName(preceding_hashes_df, allowMissingColumns=True)
        .select(
            "conv_id",
            "is_last",
            *(
                F.bit_xor(name).over(running_window).alias(name)
                for name in _HASH_COLUMNS
            ),
        )
        .filter(F.col("is_last").isNotNull())
    )


def _turn_digests(salt: str) -> Column:
    return F.transform(
        "turns", lambda turn: F.xxhash64(F.lit(salt), turn["role"], turn["text"])
    )


def _find_superseded_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return the ids of conversations that are a strict prefix of another or duplicate one with a smaller id."""
    prefix_stats_df = prefixes_df.groupBy(*_HASH_COLUMNS).agg(
        F.bool_or(~F.col("is_last")).alias("goes_on"),
        F.min("conv_id").alias("first_id"),
    )
    return (
        prefixes_df.filter("is_last")
        .join(prefix_stats_df, list(_HASH_COLUMNS))
        .filter(F.col("goes_on") | ~F.col("conv_id").eqNullSafe(F.col("first_id")))
        .select("conv_id")
    )


def _render(chunks_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(render_header(turn), turn["text"], F.lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + F.length(render_turn(turn))
        span = F.struct(
            (acc["end"] + F.length(render_header(turn))).alias("start"),
            end.alias("end"),
        )
        spans = F.when(
            turn["role"].isin(*template.trained_roles),
            F.array_append(acc["spans"], span),
        )
        return F.struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    initial_state = F.expr(
        "cast(struct(0, array()) AS struct<end: long, spans: array<struct<start: long, end: long>>>)"
    )
    return chunks_df.select(
        *_CHUNK_KEY,
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )
