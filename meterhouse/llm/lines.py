"""Exact and near-duplicate line removal across a corpus, implemented entirely in Spark SQL."""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.expressions import (
    ROW_KEY,
    bind_once,
    dedup_sort_key,
    unpack_input_columns,
    pack_input_columns,
    text_key,
)
from meterhouse.llm.passes import run_in_passes
from meterhouse.llm.tasks import checkpoint
from meterhouse.operators.components import connected_components, extend_components
from meterhouse.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_null_safe,
)
from meterhouse.session import with_settings
from meterhouse.sources.scratch import Stored

_BLOCK_BITS = 32
_BLOCK_MASK = (1 << _BLOCK_BITS) - 1
# Hash families: default SimHash, finer word SimHashes, trigram SimHashes and single-character deletions.
# A bucket key encodes its family in its lowest bits.
_USUAL, _WORDS, _GRAMS, _DELETIONS = range(4)
_FAMILY_MASK = 3
# Shorter words occur in most lines, and would make all SimHashes similar.
_MIN_WORD_BYTES = 4
_LANE_BITS = (8, 16, 32)
# Bits left for the voter count in a positive long, after a block's bits and its index (one of 32).
_DEFAULT_VOTER_BITS = 26
_MAX_CHAR_COMPARISON_LENGTH = 200
_GRAM, _STRETCH = 3, 128
_MAX_DELETION_HASH_LENGTH = 40
# A four-byte UTF-8 character, and a mask of the 19 bits that can be set without making it invalid.
_WIDE_CHARACTER = 0xF2808080
_FREE_BITS = 0x013F3F3F
# Above this bucket size, it is worth finding a few edges to avoid an all-pairs comparison. Does not affect results.
_LARGE_BUCKET_SIZE = 32
# Approximate shuffle bytes per (line, bucket) row: on its own, with bucket aggregates, and with blocks and text.
_ENTRY_BYTES = 18
_BUCKET_BYTES = 48
_MEMBER_BYTES = 128
# Scratch space per pass: a fraction of the total text size, and a lower bound. Does not affect results.
_PASS_SHARE, _LEAST_PASS_BYTES = 0.4, 256 << 20
# Target shuffled text size per hashing task, and the line count above which it falls back to sort-based aggregation.
_HASHED_BYTES_PER_TASK = 4 << 20
_MAX_HELD_LINES = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Thresholds for treating two normalised lines as near-duplicates.

    A line's SimHash has ``blocks`` blocks of 32 bits. Each distinct word of four bytes or more is a
    feature ("voter") of exactly one block, chosen by the word's hash. An edit therefore changes at most two
    blocks, and by the pigeonhole principle fewer than ``blocks / 2`` edits always leave some unchanged.

    Two hashes must match in a run of adjacent blocks (wrapping around) with at least ``min_voters``
    voters, or else in all blocks. Their Hamming distance must be at most ``max_distance``. Finally, the
    lines' edit similarity, one minus the Levenshtein distance over the greater length, must be at least
    ``percent``. Edits are counted in characters. If a line has over 200, word-level similarity also qualifies.

    Long lines also get finer SimHashes: the block count is doubled until it exceeds the number that the
    allowed word edits can change. A matching run in one of these makes a candidate pair, regardless of
    ``max_distance``.

    The same applies to lines with at most three times ``min_voters`` word features, whose finer SimHashes
    use all their character trigrams as features. Lines of up to 40 characters have few trigrams too, so
    they also become candidates whenever they are one edit apart.

    A lower ``min_voters`` improves recall for heavily edited lines, but causes more false-positive
    bucket collisions.
    """

    blocks: int = 8
    max_distance: int = 56
    percent: int = 85
    min_voters: int = 4

    def __post_init__(self) -> None:
        if not (
            3 <= self.blocks <= 32 and 0 < self.percent <= 100 and self.min_voters > 0
        ):
            raise ValueError(
                "Blocks must be between 3 and 32, the percentage between 1 and 100, and voters at least 1"
            )


def drop_repeated_lines(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    pass_bytes: int | None = None,
) -> DataFrame:
    """Keep only the first occurrence, by ``doc_id`` and line number, in each connected component of similar lines.

    Lines are split on ``\\n``. They are compared in lower case, with each run of non-alphanumeric
    characters collapsed to one space. Lines without any letter or digit are always kept.

    Returns every input row and column, with ``text`` holding the remaining lines unchanged, plus
    ``n_lines_dropped``, which replaces any input column of that name. A null text stays null, and
    a text whose lines are all dropped becomes empty. Null ids sort last. Rows with the same id and text
    are indistinguishable, and keep the same lines. Empty input gives empty output.

    The bucket entries take more space than the texts, so they are processed in passes that each
    shuffle about ``pass_bytes``: by default 40% of the total text size. To save space, ``docs`` is
    also scanned several times rather than materialised.
    """
    if pass_bytes is not None and pass_bytes < 1:
        raise ValueError("A pass must have at least 1 byte")
    raw_lines = docs.select("doc_id", text_key(), "text").select(
        *ROW_KEY, F.posexplode(F.split("text", "\n"))
    )
    total_bytes, max_line_bytes = raw_lines.agg(
        *(F.zeroifnull(agg(F.octet_length("col"))) for agg in (F.sum, F.max))
    ).first()
    pass_budget = pass_bytes or max(int(_PASS_SHARE * total_bytes), _LEAST_PASS_BYTES)
    lane_bits = _choose_lane_bits(max_line_bytes)

    # Shuffled text is about half its raw size. Each pass filters on the raw text, so it normalises only its own lines.
    shuffle_bytes = total_bytes // 2
    with with_settings(
        docs.sparkSession,
        _small_partition_settings(docs.sparkSession, min(shuffle_bytes, pass_budget)),
    ):
        entries = run_in_passes(
            lambda pass_filter: _build_bucket_entries(
                raw_lines.filter(pass_filter), lane_bits, config
            ),
            "col",
            shuffle_bytes,
            pass_budget,
        )
    collisions = _with_pivots(
        _filter_colliding_entries(entries, pass_budget), pass_budget
    )
    occurrences, forms = _occurrences_and_forms(_normalise_lines(raw_lines), collisions)
    members = _bucket_members(collisions, forms, lane_bits, config, pass_budget)
    groups = _line_groups(
        members, forms.rows.select("line", "form"), config, pass_budget
    )
    _release(members, forms)
    duplicates = _find_duplicate_occurrences(occurrences.rows, groups)
    _release(occurrences, groups)

    def join_remaining_lines(all_lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(line_numbers, lambda number: all_lines[number]), "\n"
        )

    text = F.col("document")["text"]
    deduped_text = F.when(F.isnull("dropped"), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )
    return join_null_safe(
        docs.select(pack_input_columns(), "doc_id", text_key()),
        duplicates.rows,
        ROW_KEY,
        "left",
    ).select(
        *unpack_input_columns(docs, but=["n_lines_dropped"], text=deduped_text),
        F.coalesce(F.array_size("dropped"), F.lit(0))
        .cast("long")
        .alias("n_lines_dropped"),
    )


def normalise(line: Column) -> Column:
    """Lowercase a line and keep only its alphanumeric runs, separated by single spaces."""
    # Java's regex engine uses a lookup table for explicitly listed letters, which is faster than a range.
    cleaned = F.trim(
        F.regexp_replace(
            F.lower(line), rf"[^{ascii_lowercase} ](?<![\p{{L}}\p{{M}}\p{{N}}]) ?", " "
        )
    )
    return bind_once(
        cleaned,
        lambda text: F.when(
            text.contains("  "), F.regexp_replace(text, " +", " ")
        ).otherwise(text),
    )


def _normalise_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the ``number``, normalised text (``form``) and its hash (``line``) for lines with a letter or digit."""
    lines = raw_lines.select(
        *ROW_KEY,
        F.col("pos").alias("number"),
        _evaluate_once(normalise(F.col("col"))).alias("form"),
    )
    return lines.filter(F.col("form") != "").withColumn("line", F.xxhash64("form"))


def _choose_lane_bits(max_line_bytes: int) -> int:
    """Return the narrowest safe lane width, which needs the fewest sums, for raw lines of up to ``max_line_bytes``."""
    # A word is followed by a space, but one of its first four bytes may have been added by lowercasing.
    return next(
        bits
        for bits in _LANE_BITS
        if (max_line_bytes + 1) // _MIN_WORD_BYTES < 1 << bits - 1
    )


def simhashes(forms: DataFrame, lane_bits: int, config: SimilarityConfig) -> DataFrame:
    """Replace ``form`` with its SimHash in columns ``block_0``, ``block_1``, etc., grouping by the other columns.

    Each block stores its voter count above its 32 hash bits. Each sum counts the votes for several
    bits at once, packed into lanes of ``lane_bits``. A form must have fewer than ``2 ** (lane_bits - 1)``
    word features, and a form with none produces no row.
    """
    key_cols = [name for name in forms.columns if name != "form"]
    hashes = forms.select(
        *key_cols,
        F.explode(_distinct_voting_hashes(_word_hashes("form"))).alias("hash"),
    )
    nonempty_blocks = _aggregate_block_votes(
        hashes, _block_index_sql(config.blocks), lane_bits
    )
    block_cols = (
        F.expr(f"max(if(block = {n}, bits, 0)) AS {name}")
        for n, name in enumerate(_block_names(config))
    )
    return nonempty_blocks.groupBy(*key_cols).agg(*block_cols)


def _word_hashes(form_col: str) -> Column:
    """Hash each word, using 0 for words too short to be SimHash features."""
    return F.expr(
        f"transform(split({form_col}, ' '), w -> if(octet_length(w) >= {_MIN_WORD_BYTES}, xxhash64(w), 0L))"
    )


def _distinct_voting_hashes(word_hashes: Column) -> Column:
    return F.array_distinct(F.array_remove(word_hashes, 0))


def _trigram_hashes(form_col: str) -> Column:
    """Return the distinct hashes of a line's character trigrams."""

    def hash_trigrams(chars: Column) -> Column:
        first_chars = F.slice(chars, 1, F.size(chars) - _GRAM + 1)
        return F.transform(
            first_chars,
            lambda char, i: F.xxhash64(
                char, *(chars[i + offset] for offset in range(1, _GRAM))
            ),
        )

    return F.array_distinct(
        bind_once(
            F.split(F.concat(F.lit(" "), form_col, F.lit(" ")), ""), hash_trigrams
        )
    )


def _block_index_sql(n_blocks: int | str) -> str:
    """Return the SQL expression that maps a ``hash`` to its block index."""
    return f"shiftrightunsigned(hash, {_BLOCK_BITS}) % {n_blocks}"


def _aggregate_block_votes(
    hashes: DataFrame, block_sql: str, lane_bits: int
) -> DataFrame:
    """Aggregate ``hash`` rows into the feature count (``voters``) and majority ``bits`` of each non-empty ``block``."""
    key_cols = [name for name in hashes.columns if name != "hash"]
    n_sums = lane_bits // 2
    lane_mask = sum(1 << bit for bit in range(0, 64, lane_bits))
    # The upper lanes of each sum count the bits that its lower lanes do not cover.
    spread_sql = (
        f"hash & {_BLOCK_MASK} | shiftleft(shiftright(hash, {n_sums}), {_BLOCK_BITS})"
    )
    gather_sql = (
        f"won & {_BLOCK_MASK} | shiftleft(shiftright(won, {_BLOCK_BITS}), {n_sums})"
    )
    votes = hashes.selectExpr("*", f"{block_sql} AS block", f"{spread_sql} AS vote")
    # Adding this bias sets a lane's second highest bit if and only if the lane holds a strict majority of the votes.
    bias = f"({(1 << lane_bits - 2) - 1} - count(*) div 2) * {lane_mask}"
    lane_sums = (
        f"sum(shiftright(vote, {n}) & {lane_mask}) + {bias}" for n in range(n_sums)
    )
    majority_bits = (
        f"shiftleft(shiftright({lane_sum}, {lane_bits - 2}) & {lane_mask}, {n})"
        for n, lane_sum in enumerate(lane_sums)
    )
    aggregated = votes.groupBy(*key_cols, "block").agg(
        F.count("*").alias("voters"), F.expr(f"{' | '.join(majority_bits)} AS won")
    )
    return aggregated.withColumn(
        "bits", F.expr(f"shiftleft(voters, {_BLOCK_BITS}) | {gather_sql}")
    )


def _block_names(config: SimilarityConfig) -> list[str]:
    return [f"block_{i}" for i in range(config.blocks)]


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so that Spark does not re-evaluate it for a later filter."""
    return F.explode_outer(F.array(expr))


def _release(*checkpoints: Stored) -> None:
    for stored in checkpoints:
        stored.release()


def _small_partition_settings(spark: SparkSession, n_bytes: int) -> dict[str, str]:
    """Return Spark settings that split ``n_bytes`` of lines into partitions small enough to aggregate in memory."""
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        n_bytes // _HASHED_BYTES_PER_TASK,
    )
    return {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_HASHED_BYTES_PER_TASK),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            _MAX_HELD_LINES
        ),
    }


def _build_bucket_entries(
    raw_lines: DataFrame, lane_bits: int, config: SimilarityConfig
) -> Stored:
    """Return one row per distinct ``line`` and ``bucket`` of its hashes, with its occurrence count as ``copies``."""
    forms = (
        _normalise_lines(raw_lines)
        .groupBy("line")
        .agg(F.first("form").alias("form"), F.count("*").alias("copies"))
    )
    signatures = _compute_nonempty_blocks(
        _explode_length_classes(_with_votes(forms, config), config), lane_bits, config
    )
    return checkpoint(
        _with_buckets(signatures, config).select("bucket", "line", "copies")
    )


def _is_hash_family(family: int) -> Column:
    return F.col("family") == family


def _with_votes(forms: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``form`` with one row per hash ``family`` that has features (``votes``), with ``length`` in its units.

    Trigrams are used for lines with so few word features that one edit could change every run of blocks.
    The shortest lines are also hashed whole and with each single character deleted. Lines one edit apart
    share one of these hashes.
    """
    key_cols = [name for name in forms.columns if name != "form"]
    length = F.col("n_characters")
    hashed = forms.withColumns(
        {"hashes": _word_hashes("form"), "n_characters": F.length("form")}
    )
    with_words = hashed.withColumns(
        {"words": _distinct_voting_hashes(F.col("hashes")), "n_words": F.size("hashes")}
    )
    use_deletions = (length <= _MAX_DELETION_HASH_LENGTH) & (
        _allowed_edits(length + 1, config.percent) > 0
    )
    deletion_hashes = F.expr(
        "transform(sequence(0, n_characters), n -> xxhash64(left(form, n) || substring(form, n + 2)))"
    )
    trigrams = F.when(F.size("words") <= 3 * config.min_voters, _trigram_hashes("form"))
    features = with_words.withColumns(
        {
            "grams": trigrams,
            "variants": F.when(use_deletions, F.array_distinct(deletion_hashes)),
        }
    )
    word_families = f"{_USUAL}, n_characters, words, {_WORDS}, n_words, words"
    char_families = (
        f"{_GRAMS}, n_characters, grams, {_DELETIONS}, n_characters, variants"
    )
    unpivot_sql = (
        f"stack(4, {word_families}, {char_families}) AS (family, length, votes)"
    )
    return features.selectExpr(*key_cols, unpivot_sql).filter("size(votes) > 0")


def _explode_length_classes(features: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Emit one row per hash size (``n_blocks``): the line's own, and that of any longer line that could match it."""

    def n_doublings(length: Column) -> Column:
        min_word_blocks = 2 * _allowed_edits(length, config.percent) + 1
        min_blocks = (
            F.when(_is_hash_family(_WORDS), min_word_blocks)
            .when(_is_hash_family(_GRAMS), length / config.min_voters)
            .otherwise(0)
        )
        return F.ceil(F.log2(F.greatest(min_blocks / config.blocks, F.lit(1)))).cast(
            "int"
        )

    max_match_length = F.expr(f"100L * length div {config.percent}")
    exploded = features.withColumn(
        "n_blocks",
        F.explode(
            F.sequence(n_doublings(F.col("length")), n_doublings(max_match_length))
        ),
    )
    non_redundant = exploded.filter(~_is_hash_family(_WORDS) | (F.col("n_blocks") > 0))
    return non_redundant.withColumn(
        "n_blocks", F.expr(f"shiftleft({config.blocks}L, n_blocks)")
    )


def _compute_nonempty_blocks(
    features: DataFrame, lane_bits: int, config: SimilarityConfig
) -> DataFrame:
    """Collect the sorted non-empty blocks of each line, ``family`` and ``n_blocks`` as ``filled``.

    Each block is packed into a long as index, voter count and hash bits, from high to low.
    Deletion hashes pass through unchanged.
    """
    key_cols = ("line", "copies", "family", "n_blocks")
    voter_bits = _voter_bits(config)
    hashes = features.select(*key_cols, F.explode("votes").alias("hash"))
    blocks = _aggregate_block_votes(
        hashes,
        f"if(family = {_DELETIONS}, hash, {_block_index_sql('n_blocks')})",
        lane_bits,
    )
    header = f"shiftleft(block, {voter_bits}) | least(voters, shiftleft(1L, {voter_bits}) - 1)"
    packed = F.expr(
        f"if(family = {_DELETIONS}, block, shiftleft({header}, {_BLOCK_BITS}) | bits & {_BLOCK_MASK})"
    )
    return (
        blocks.withColumn("packed", packed)
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list("packed")).alias("filled"))
    )


def _voter_bits(config: SimilarityConfig) -> str:
    return f"if(family = {_USUAL}, {_DEFAULT_VOTER_BITS}, {max(8, config.min_voters.bit_length())})"


def _with_buckets(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Emit one row per non-empty block, whose ``bucket`` hashes the shortest run from it with enough voters.

    Only the default SimHash includes block indices in the bucket key. Each deletion hash is its own bucket.
    """
    masked = signatures.selectExpr(
        "*", f"shiftleft(1L, {_BLOCK_BITS} + {_voter_bits(config)}) - 1 AS unplaced"
    )
    with_kind = masked.selectExpr(
        "*",
        "xxhash64(family, n_blocks) AS kind",
        f"if(family = {_USUAL}, -1, unplaced) AS mask",
    )
    run_cols = [f"run_{offset}" for offset in range(config.min_voters)]
    run_exprs = (
        f"filled[(pos + {offset}) % size(filled)] & mask AS {name}"
        for offset, name in enumerate(run_cols)
    )
    runs = with_kind.select("*", F.posexplode("filled")).selectExpr("*", *run_exprs)
    prefix_hashes = (
        F.when(_has_min_voters(run_cols[:n], config), F.xxhash64("kind", *run_cols[:n]))
        for n in range(1, len(run_cols))
    )
    bucket = F.coalesce(
        F.when(_is_hash_family(_DELETIONS), F.col("col")),
        *prefix_hashes,
        F.xxhash64("kind", *run_cols),
    )
    return runs.withColumn(
        "bucket", bucket.bitwiseAND(~_FAMILY_MASK).bitwiseOR(F.col("family"))
    )


def _has_min_voters(block_cols: list[str], config: SimilarityConfig) -> Column:
    return (
        sum(
            F.expr(f"shiftright({block} & unplaced, {_BLOCK_BITS})")
            for block in block_cols
        )
        >= config.min_voters
    )


def _line_groups(
    members: Stored, forms: DataFrame, config: SimilarityConfig, pass_bytes: int
) -> Stored:
    """Return the connected ``component`` of each line (``node``) that has a near-duplicate.

    A bucket of near-duplicates has too many pairs to compare, but needs only a few edges to be
    connected. Each line is therefore first compared only with its bucket's pivots. If that leaves many
    lines unconnected, as with templated text, each is compared with the next in alphabetical order.
    After that, only pairs with a line outside their bucket's largest group (an outsider) can change
    the result, and all of those are compared.
    """

    def find_pivot_pairs(pass_filter: Column) -> Stored:
        batch = members.rows.filter(pass_filter)
        return _stored_pairs(
            _find_candidate_pairs(
                batch.filter("is_pivot"), batch, "x.line != y.line", config
            )
        )

    def find_neighbour_pairs(pass_filter: Column) -> Stored:
        large_buckets = _with_group_membership(
            members.rows.filter(pass_filter & _is_prunable(_LARGE_BUCKET_SIZE)),
            forms,
            groups,
            _LARGE_BUCKET_SIZE,
        )
        ordered = large_buckets.rows.orderBy("bucket", "opening").drop("opening")
        numbered = checkpoint(
            ordered.withColumn("place", F.monotonically_increasing_id())
        )
        large_buckets.release()
        join_sides = (
            numbered.rows.withColumn(
                "bucket", F.array("bucket", F.col("place") + offset)
            )
            for offset in (0, 1)
        )
        return _stored_pairs(
            _find_candidate_pairs(*join_sides, "x.group != y.group", config), numbered
        )

    def find_outsider_pairs(pass_filter: Column) -> Stored:
        labelled = _with_group_membership(
            members.rows.filter(pass_filter & _is_prunable(0)), forms, groups, 0
        )
        pair_condition = "x.group != y.group AND (x.line < y.line OR NOT y.is_outsider)"
        similarity_check = _similar_if_short(config.percent)
        candidates = _find_candidate_pairs(
            labelled.rows.filter("is_outsider"),
            labelled.rows,
            pair_condition,
            config,
            similarity_check,
        )
        return _stored_pairs(candidates, labelled)

    def build_edges(
        find_pairs: Callable[[Column], Stored], n_shuffled_rows: int
    ) -> Stored:
        pairs = run_in_passes(
            find_pairs, "bucket", n_shuffled_rows * _MEMBER_BYTES, pass_bytes
        )
        return _verify_pairs(pairs, forms, config, pass_bytes)

    edges = build_edges(find_pivot_pairs, members.size)
    groups = connected_components(edges.rows)
    edges.release()
    for find_pairs, metric in (
        (find_neighbour_pairs, "n_crowded"),
        (find_outsider_pairs, "n_unsettled"),
    ):
        if members.metrics[metric]:
            edges = build_edges(find_pairs, 2 * members.metrics[metric])
            previous_groups = groups
            groups = (
                extend_components(previous_groups, edges.rows)
                if edges.size
                else previous_groups
            )
            edges.release()
            if groups is not previous_groups:
                previous_groups.release()
    return groups


def _is_prunable(n_outsiders: int) -> Column:
    """Check for a non-pivot in a bucket with over ``n_outsiders`` lines besides a pivot and one largest-group line."""
    return ~F.col("is_pivot") & (F.col("n_members") > n_outsiders + 2)


def _filter_colliding_entries(entries: Stored, pass_bytes: int) -> Stored:
    """Keep only the entries of the few buckets with more than one entry. Releases ``entries``."""

    def find_collisions(pass_filter: Column) -> Stored:
        batch = entries.rows.filter(pass_filter)
        buckets = checkpoint(
            batch.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        matched = checkpoint(
            batch.join(_with_hash_join_hint(buckets), "bucket", "left_semi")
        )
        buckets.release()
        return matched

    collisions = run_in_passes(
        find_collisions, "bucket", entries.size * _ENTRY_BYTES, pass_bytes
    )
    entries.release()
    return collisions


def _with_pivots(collisions: Stored, pass_bytes: int) -> Stored:
    """Deduplicate buckets and return each ``bucket`` and ``line`` with ``n_members``. Releases ``collisions``.

    A bucket's most frequent line is flagged ``is_pivot``. Large buckets also get a random pivot, which
    probably belongs to the dominant cluster. Near-duplicates share most of their buckets. Buckets of one
    family that hold the same lines would generate the same candidate pairs, so only one is kept.

    A line whose raw variants were hashed in different passes is counted several times, which only costs
    extra comparisons.
    """
    random_rank = F.hash("line")
    n_members = F.count("*")
    frequent_pivot = F.max_by("line", F.shiftleft("copies", 32) + random_rank).alias(
        "frequent"
    )
    random_pivot = F.when(
        n_members > _LARGE_BUCKET_SIZE, F.min_by("line", random_rank)
    ).alias("random")
    checksums_sql = f"sum(shiftright(line, {_BLOCK_BITS})), sum(line & {_BLOCK_MASK})"
    fingerprint = F.expr(
        f"if(min(line) < max(line), xxhash64(bucket & {_FAMILY_MASK}, {checksums_sql}), NULL) AS company"
    )

    def summarise_buckets(pass_filter: Column) -> Stored:
        stats = (
            collisions.rows.filter(pass_filter)
            .groupBy("bucket")
            .agg(
                fingerprint, frequent_pivot, random_pivot, n_members.alias("n_members")
            )
        )
        return checkpoint(stats.filter("company IS NOT NULL"))

    def deduplicate_buckets(pass_filter: Column) -> Stored:
        grouped = bucket_stats.rows.filter(pass_filter).groupBy(
            "company", "frequent", "random", "n_members"
        )
        return checkpoint(grouped.agg(F.min("bucket").alias("bucket")).drop("company"))

    def flag_pivots(pass_filter: Column) -> Stored:
        joined = collisions.rows.filter(pass_filter).join(
            _with_hash_join_hint(
                unique_buckets.derive(unique_buckets.rows.filter(pass_filter))
            ),
            "bucket",
        )
        is_pivot = F.expr("line = frequent OR line <=> random").alias("is_pivot")
        return checkpoint(joined.select("bucket", "line", "n_members", is_pivot))

    bucket_stats = run_in_passes(
        summarise_buckets, "bucket", collisions.size * _BUCKET_BYTES, pass_bytes
    )
    unique_buckets = run_in_passes(
        deduplicate_buckets, "company", bucket_stats.size * _BUCKET_BYTES, pass_bytes
    )
    bucket_stats.release()
    flagged = run_in_passes(
        flag_pivots,
        "bucket",
        collisions.size * _ENTRY_BYTES + unique_buckets.size * _BUCKET_BYTES,
        pass_bytes,
    )
    _release(collisions, unique_buckets)
    return flagged


def _bucket_members(
    collisions: Stored,
    forms: Stored,
    lane_bits: int,
    config: SimilarityConfig,
    pass_bytes: int,
) -> Stored:
    """Add each line's ``length`` and signature blocks for its bucket's hash family. Releases ``collisions``.

    Few lines share a bucket, so their blocks are computed here rather than stored for every line. The
    join key is the line, so repeated blocks are stored next to each other and compress well.
    """

    def join_signatures(pass_filter: Column) -> Stored:
        batch = forms.rows.filter(pass_filter)
        default_forms = batch.filter(f"bit_get(families, {_USUAL}) = 1").select(
            "line", F.length("form").alias("length"), "form"
        )
        default_signatures = simhashes(default_forms, lane_bits, config).withColumn(
            "family", F.lit(_USUAL)
        )
        other_features = _with_votes(batch, config).filter(
            f"family != {_USUAL} AND bit_get(families, family) = 1"
        )
        signatures = _compute_bitmap_signatures(other_features, config).unionByName(
            default_signatures, allowMissingColumns=True
        )
        entries = collisions.rows.filter(pass_filter).withColumn(
            "family", F.expr(f"int(bucket & {_FAMILY_MASK})")
        )
        joined = signatures.join(entries.hint("merge"), ["line", "family"]).drop(
            "family"
        )
        return checkpoint(
            joined,
            n_crowded=F.count_if(_is_prunable(_LARGE_BUCKET_SIZE)),
            n_unsettled=F.count_if(_is_prunable(0)),
        )

    members = run_in_passes(
        join_signatures,
        "line",
        3 * forms.size * _MEMBER_BYTES + collisions.size * _ENTRY_BYTES,
        pass_bytes,
    )
    collisions.release()
    return members


def _compute_bitmap_signatures(
    features: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build bitmaps in place of finer hashes. Each feature sets one bit; the allowed edits clear at most ``slack``."""
    max_edits = _allowed_edits(F.col("length"), config.percent)
    slack = (
        F.when(_is_hash_family(_WORDS), max_edits)
        .when(_is_hash_family(_GRAMS), _GRAM * max_edits)
        .otherwise(F.size("votes"))
    )
    key_cols = "line", "family", "length", "slack"
    hashes = features.withColumn("slack", slack).select(
        *key_cols, F.explode("votes").alias("hash")
    )
    block_sql = _block_index_sql(config.blocks)
    bit_sql = "shiftleft(1L, int(hash & 63))"
    bitmaps = (
        F.expr(f"bit_or(if({block_sql} = {n}, {bit_sql}, 0)) AS {name}")
        for n, name in enumerate(_block_names(config))
    )
    return hashes.groupBy(*key_cols).agg(*bitmaps)


def _with_hash_join_hint(build_side: Stored) -> DataFrame:
    """Hint a hash join on the much smaller side, whose keys are distinct, to avoid sorting the other side."""
    return (
        F.broadcast(build_side.rows)
        if build_side.size <= MAX_BROADCAST_ROWS
        else build_side.rows.hint("shuffle_hash")
    )


def _occurrences_and_forms(
    lines: DataFrame, collisions: Stored
) -> tuple[Stored, Stored]:
    """Return all occurrences of each ``line``, and the ``form`` and ``families`` bitmask of the colliding lines."""
    families = F.expr(f"bit_or(shiftleft(1, int(bucket & {_FAMILY_MASK}))) AS families")
    colliding_lines = checkpoint(collisions.rows.groupBy("line").agg(families))
    joined = lines.join(broadcast_if_small(colliding_lines), "line", "left")
    annotated = checkpoint(
        joined.withColumn("form", F.expr("if(families IS NULL, NULL, form)"))
    )
    occurrences = checkpoint(annotated.rows.drop("form", "families"))
    forms = checkpoint(
        annotated.rows.select("line", "families", "form")
        .filter("form IS NOT NULL")
        .distinct()
    )
    _release(colliding_lines, annotated)
    return occurrences, forms


def _with_group_membership(
    members: DataFrame, forms: DataFrame, groups: Stored, n_outsiders: int
) -> Stored:
    """Return the members of buckets with more than ``n_outsiders`` lines outside their largest group.

    Adds each line's ``group``, ``is_outsider`` flag and text prefix (``opening``), which holds a short line in full.
    """
    labelled = _with_group(members, groups)
    largest_group = F.max(F.struct("count", "group"))["group"]
    outsider_count = F.sum("count") - F.max("count")
    group_sizes = labelled.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        largest_group.alias("largest"), outsider_count.alias("outside")
    )
    buckets = checkpoint(
        bucket_stats.filter(F.col("outside") > n_outsiders).drop("outside")
    )
    unresolved = labelled.join(broadcast_if_small(buckets), "bucket")
    flagged = unresolved.withColumn("is_outsider", F.col("group") != F.col("largest"))
    prefixes = forms.select(
        "line", F.substring("form", 1, _MAX_CHAR_COMPARISON_LENGTH + 1).alias("opening")
    )
    result = checkpoint(
        flagged.drop("largest", "n_members", "is_pivot").join(prefixes, "line")
    )
    buckets.release()
    return result


def _similar_if_short(percent: int) -> Column:
    """Check short lines' similarity inside the join, as their chance collisions grow quadratically. Long lines pass."""
    left = F.col("x.opening")
    right = F.col("y.opening")
    length = F.greatest(F.length(left), F.length(right))
    return (length > _MAX_CHAR_COMPARISON_LENGTH) | _is_within_edit_distance(
        left, right, _allowed_edits(length, percent)
    )


def _find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    pair_condition: str,
    config: SimilarityConfig,
    expensive_check: Column | None = None,
) -> DataFrame:
    """Join members ``x`` and ``y`` on bucket, ``pair_condition``, similar length and hash, and ``expensive_check``.

    The predicates are evaluated in this order. Spark would push a filter on the result ahead of all of them.
    """

    def bit_count_sql(block_template: str) -> str:
        return " + ".join(
            f"bit_count({block_template.format(name)})" for name in _block_names(config)
        )

    hamming_distance = bit_count_sql(f"(x.{{0}} ^ y.{{0}}) & {_BLOCK_MASK}")
    cleared_bits = f"greatest({bit_count_sql('x.{0} & ~y.{0}')}, {bit_count_sql('y.{0} & ~x.{0}')})"
    is_candidate = F.expr(
        f"x.bucket = y.bucket AND {pair_condition}"
        f" AND 100L * least(x.length, y.length) >= {config.percent}L * greatest(x.length, y.length)"
        f" AND if(x.slack IS NULL, {hamming_distance} <= {config.max_distance}, {cleared_bits} <= greatest(x.slack, y.slack))"
    )
    return left.alias("x").join(
        right.alias("y"),
        is_candidate if expensive_check is None else is_candidate & expensive_check,
    )


def _stored_pairs(candidates: DataFrame, *to_release: Stored) -> Stored:
    """Checkpoint the ``x`` and ``y`` candidates as distinct line pairs ``a`` < ``b``, then release ``to_release``."""
    pairs = checkpoint(
        candidates.selectExpr(
            "least(x.line, y.line) AS a", "greatest(x.line, y.line) AS b"
        ).distinct()
    )
    _release(*to_release)
    return pairs


def _verify_pairs(
    pairs: Stored, forms: DataFrame, config: SimilarityConfig, pass_bytes: int
) -> Stored:
    """Keep only the pairs that meet the edit similarity threshold. Releases ``pairs``, or returns it if empty."""
    if not pairs.size:
        return pairs

    def verify_batch(pass_filter: Column) -> Stored:
        batch = pairs.rows.filter(pass_filter).distinct()
        with_text = batch.join(forms.toDF("a", "form_a"), "a").join(
            forms.toDF("b", "form_b"), "b"
        )
        similar = with_text.filter(
            is_edit_similar(F.col("form_a"), F.col("form_b"), config.percent)
        )
        return checkpoint(similar.select("a", "b"))

    sizes = forms.select(
        F.col("line").alias("a"),
        (F.octet_length("form") + 3 * _ENTRY_BYTES).alias("n_bytes"),
    )
    total_size = checkpoint(
        pairs.rows.join(sizes, "a").agg(F.sum("n_bytes").alias("n_bytes")),
        n_bytes=F.max("n_bytes"),
    )
    edges = run_in_passes(
        verify_batch, F.xxhash64("a", "b"), total_size.metrics["n_bytes"], pass_bytes
    )
    _release(pairs, total_size)
    return edges


def is_edit_similar(left: Column, right: Column, percent: int) -> Column:
    """Check if two normalised lines have an edit similarity of at least ``percent``; see :class:`SimilarityConfig`."""
    length = F.greatest(F.length(left), F.length(right))
    words = F.array(F.split(left, " "), F.split(right, " "))
    max_edits = _allowed_edits(length, percent)
    char_match = _is_within_edit_distance(left, right, max_edits)
    word_match = bind_once(
        words, lambda pair: _is_word_edit_similar(pair[0], pair[1], percent)
    )
    either_match = (
        F.when(word_match, True)
        .when(_fails_pigeonhole_filter(left, right, max_edits), False)
        .otherwise(char_match)
    )
    return F.when(length <= _MAX_CHAR_COMPARISON_LENGTH, char_match).otherwise(
        either_match
    )


def _fails_pigeonhole_filter(left: Column, right: Column, max_edits: Column) -> Column:
    """Check if a cheap lower bound on the character edit distance exceeds ``max_edits``.

    ``left`` is split into segments. Each one that ``right`` lacks near the same position requires an edit.
    """

    def count_missing_segments(
        chunk: Column, index: Column, max_shift: Column
    ) -> Column:
        window = F.substring(
            right,
            F.greatest(index * _STRETCH - max_shift, F.lit(0)) + 1,
            _STRETCH + 2 * max_shift,
        )
        segments = F.regexp_extract_all(chunk, F.lit(".{4}"), 0)
        return bind_once(
            window,
            lambda text: F.size(
                F.filter(segments, lambda segment: ~text.contains(segment))
            ),
        )

    def count_missing_per_chunk(max_shift: Column) -> Column:
        chunks = F.regexp_extract_all(left, F.lit(f".{{1,{_STRETCH}}}"), 0)
        return F.transform(
            chunks, lambda chunk, index: count_missing_segments(chunk, index, max_shift)
        )

    counts = bind_once(
        F.shiftright(max_edits + F.abs(F.length(left) - F.length(right)), 1),
        count_missing_per_chunk,
    )
    return F.aggregate(counts, F.lit(0), lambda acc, n: acc + n) > max_edits


def _is_word_edit_similar(left: Column, right: Column, percent: int) -> Column:
    """Check if two word arrays have an edit similarity of at least ``percent``.

    Levenshtein distance takes quadratic time, so most pairs are decided first by counting mismatched
    positions. For the rest, the common prefix and suffix are trimmed, which never changes the distance,
    and each remaining word is hashed to one character.
    """
    max_edits = _allowed_edits(F.greatest(F.size(left), F.size(right)), percent)

    def match_mask(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))

    def prefix_length(matches: Column) -> Column:
        return F.array_position(F.array_append(matches, False), False) - 1

    def encode_as_chars(words: Column) -> Column:
        codes = F.transform(
            words,
            lambda word: F.hex(
                F.xxhash64(word).bitwiseAND(_FREE_BITS) + _WIDE_CHARACTER
            ),
        )
        return F.unhex(F.array_join(codes, "")).cast("string")

    def is_similar_after_trim(affix_lengths: Column) -> Column:
        n_trimmed = F.least(
            affix_lengths[0] + affix_lengths[1], F.size(left), F.size(right)
        )
        remainders = (
            F.slice(words, affix_lengths[0] + 1, F.size(words) - n_trimmed)
            for words in (left, right)
        )
        return _is_within_edit_distance(*map(encode_as_chars, remainders), max_edits)

    affix_lengths = F.array(
        prefix_length(match_mask(left, right)),
        prefix_length(match_mask(F.reverse(left), F.reverse(right))),
    )
    n_mismatches = F.size(F.array_remove(match_mask(left, right), True))
    return F.when(n_mismatches <= max_edits, True).otherwise(
        bind_once(affix_lengths, is_similar_after_trim)
    )


def _allowed_edits(length: Column, percent: int) -> Column:
    return F.floor(length.cast("long") * (100 - percent) / 100).cast("int")


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    return F.call_function("levenshtein", left, right, max_edits) >= 0


def _with_group(lines: DataFrame, groups: Stored) -> DataFrame:
    labelled = lines.join(
        broadcast_if_small(groups).toDF("line", "group"), "line", "left"
    )
    return labelled.withColumn("group", F.coalesce("group", "line"))


def _find_duplicate_occurrences(lines: DataFrame, groups: Stored) -> Stored:
    """Collect, per document, the line numbers that are not their group's first occurrence, as ``dropped``."""
    labelled = _with_group(lines, groups)
    duplicate_groups = checkpoint(
        labelled.groupBy("group").count().filter("count > 1").drop("count")
    )
    occurrences = checkpoint(
        labelled.join(broadcast_if_small(duplicate_groups), "group", "left_semi")
    )
    first_occurrences = checkpoint(
        occurrences.rows.groupBy("group").agg(
            F.min(dedup_sort_key("number")).alias("first")
        )
    )
    duplicates = occurrences.rows.join(
        broadcast_if_small(first_occurrences), "group"
    ).filter(dedup_sort_key("number") != F.col("first"))
    dropped = checkpoint(
        duplicates.groupBy(*ROW_KEY).agg(F.collect_set("number").alias("dropped"))
    )
    _release(duplicate_groups, occurrences, first_occurrences)
    return dropped
