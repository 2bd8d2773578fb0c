"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from functools import cache, reduce
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterhouse.llm.lines import (
    SimilarityConfig,
    _line_groups,
    _stored_pairs,
    drop_repeated_lines,
    is_edit_similar,
    simhashes,
)
from meterhouse.llm.tasks import checkpoint
from tests.llm.corpus import documents, apply_random_edits, random_text
from tests.support import assert_rows_equal, get_query_plan, table

SPARK_HASH_SEED = 42


def simhash_tokens(line):
    return {word for word in line.encode().split() if len(word) >= 4}


def simhash(line, n_blocks):
    return simhash_blocks(
        [xxh64_intdigest(word, SPARK_HASH_SEED) for word in simhash_tokens(line)],
        n_blocks,
    )


def simhash_blocks(hashes, n_blocks):
    """Return a (token count, majority bits) pair for each SimHash block."""
    blocks = [
        [value for value in hashes if (value >> 32) % n_blocks == block_id]
        for block_id in range(n_blocks)
    ]
    return [
        (
            len(block),
            sum(
                (2 * sum(value >> bit & 1 for value in block) > len(block)) << bit
                for bit in range(32)
            ),
        )
        for block in blocks
    ]


def are_simhashes_close(left, right, config):
    run_tokens = max_run_tokens = 0
    for left_block, right_block in zip(left * 2, right * 2):
        run_tokens = run_tokens + left_block[0] if left_block == right_block else 0
        max_run_tokens = max(max_run_tokens, run_tokens)
    distance = sum((a ^ b).bit_count() for (_, a), (_, b) in zip(left, right))
    return (
        max_run_tokens >= (1 if left == right else config.min_voters)
        and distance <= config.max_distance
    )


def length_classes(length, required_blocks, config):
    sizes = [config.blocks << n for n in range(20)]
    min_size, max_size = (
        min(n for n in sizes if n >= required_blocks(x))
        for x in (length, 100 * length // config.percent)
    )
    return {n for n in sizes if min_size <= n <= max_size}


def iter_block_runs(blocks, config):
    non_empty_blocks = [block for block in blocks if block[0]]
    for start in range(len(non_empty_blocks)):
        run = []
        while sum(n_tokens for n_tokens, _ in run) < config.min_voters:
            run.append(non_empty_blocks[(start + len(run)) % len(non_empty_blocks)])
        yield len(blocks), *run


@cache
def finer_buckets(line, config):
    sizes = length_classes(
        len(line.split()), lambda n: 2 * (n * (100 - config.percent) // 100) + 1, config
    )
    buckets = {
        run
        for n in sizes - {config.blocks}
        for run in iter_block_runs(simhash(line, n), config)
    }
    if len(simhash_tokens(line)) <= 3 * config.min_voters:
        trigrams = {f" {line} "[start : start + 3] for start in range(len(line))}
        hashes = [
            reduce(
                lambda seed, x: xxh64_intdigest(x.encode(), seed),
                trigram,
                SPARK_HASH_SEED,
            )
            for trigram in trigrams
        ]
        sizes = length_classes(len(line), lambda n: n / config.min_voters, config)
        buckets |= {
            run
            for n in sizes
            for run in iter_block_runs(simhash_blocks(hashes, n), config)
        }
    if len(line) <= 40:
        buckets |= {line[:n] + line[n + 1 :] for n in range(len(line) + 1)}
    return buckets


def levenshtein(left, right):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    while left and right and left[-1] == right[-1]:
        left, right = left[:-1], right[:-1]
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def is_similar(left, right, percent):
    def meets_threshold(a, b):
        return 100 * levenshtein(a, b) <= (100 - percent) * max(len(a), len(b))

    return (
        max(len(left), len(right)) > 200
        and meets_threshold(left.split(), right.split())
        or meets_threshold(left, right)
    )


def brute_force_deduplicate_lines(rows, config):
    def normalize(line):
        return " ".join(re.findall(r"[^\W_]+", line.lower()))

    normalized_lines = {
        line for _, text in rows for line in map(normalize, text.split("\n")) if line
    }
    hashes = {line: simhash(line, config.blocks) for line in normalized_lines}
    clusters = {line: {line} for line in normalized_lines}
    for a, b in combinations(hashes, 2):
        is_candidate = are_simhashes_close(
            hashes[a], hashes[b], config
        ) or finer_buckets(a, config) & finer_buckets(b, config)
        if b not in clusters[a] and is_candidate:
            if is_similar(a, b, config.percent):
                clusters |= dict.fromkeys(
                    clusters[a] | clusters[b], clusters[a] | clusters[b]
                )
    seen = set()
    for doc_id, text in sorted(rows):
        kept_lines = []
        for line in text.split("\n"):
            kept_lines += [] if normalize(line) in seen else [line]
            seen |= clusters.get(normalize(line), {normalize(line)} - {""})
        yield doc_id, "\n".join(kept_lines), text.count("\n") + 1 - len(kept_lines)


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(blocks=16, max_distance=40, percent=92)],
)
def test_line_deduplication_matches_brute_force(spark, likeness):
    rng = random.Random(9)
    lines = [random_text(rng, rng.randint(1, 40)) for _ in range(25)]
    for _ in range(250):
        line = apply_random_edits(rng, rng.choice(lines), rng.randint(0, 2))
        lines.append(rng.choice([line, line.title(), line.replace(" ", ",  ") + "!"]))
    rng.shuffle(lines)
    rows = [(100 - n, "\n".join([*lines[n::40], "", "---"])) for n in range(40)]
    result_df = drop_repeated_lines(documents(spark, rows), likeness)
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines_dropped"),
        list(brute_force_deduplicate_lines(rows, likeness)),
    )
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result_df))


def test_small_pass_size_does_not_change_result(spark):
    rng = random.Random(22)
    lines = [random_text(rng, rng.randint(3, 40)) for _ in range(150)]
    lines += [
        apply_random_edits(rng, rng.choice(lines[:8]), rng.randint(1, 4))
        for _ in range(50)
    ]
    rows = [(n, "\n".join(lines[n::20])) for n in range(20)]
    result_df = drop_repeated_lines(documents(spark, rows), pass_bytes=50_000)
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines_dropped"),
        list(brute_force_deduplicate_lines(rows, SimilarityConfig())),
    )


def test_buckets_are_not_recomputed_across_passes(spark, monkeypatch):
    plans, rng = [], random.Random(27)

    def checkpoint_spy(df, **metrics):
        plans.append(get_query_plan(df))
        return checkpoint(df, **metrics)

    monkeypatch.setattr("meterhouse.llm.lines.checkpoint", checkpoint_spy)
    lines = [random_text(rng, 30) for _ in range(60)]
    # Variants of a line may be assigned to either of the two passes over the text.
    lines += [
        variant
        for line in lines[:6]
        for variant in (line.title(), line + "!", apply_random_edits(rng, line, 2))
    ]
    rows = [(n, "\n".join(lines[n::7])) for n in range(7)]
    result_df = drop_repeated_lines(
        documents(spark, rows), pass_bytes=sum(map(len, lines)) // 2
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines_dropped"),
        list(brute_force_deduplicate_lines(rows, SimilarityConfig())),
    )
    assert sum("posexplode(filled" in plan for plan in plans) == 2


def test_near_duplicates_are_paired_once_per_hash_family(spark, monkeypatch):
    member_counts = []

    def line_groups_spy(members, *args):
        member_counts.append(members.size)
        return _line_groups(members, *args)

    monkeypatch.setattr("meterhouse.llm.lines._line_groups", line_groups_spy)
    line = random_text(random.Random(28), 300)
    assert get_dropped_line_counts(spark, [line], [line + " more"]) == [0, 1]
    assert member_counts == [2 * 2]


@pytest.mark.parametrize("lane_bits", [8, 16, 32])
def test_simhashes_match_reference_for_each_lane_width(spark, lane_bits):
    rng = random.Random(16)
    rows = list(enumerate(random_text(rng, n_words) for n_words in range(7, 128, 6)))
    result_df = simhashes(
        table(spark, rows, "line long, form string"), lane_bits, SimilarityConfig()
    )
    assert_rows_equal(
        result_df,
        [
            (line_id, *(n_tokens << 32 | bits for n_tokens, bits in simhash(line, 8)))
            for line_id, line in rows
        ],
    )


def test_recall_is_at_least_90_percent_without_false_positives(spark):
    rng = random.Random(17)
    originals = [random_text(rng, rng.randint(10, 120)) for _ in range(400)]
    variants = [
        (line, apply_random_edits(rng, line, 1 + line.count(" ") // 12))
        for line in originals
    ]
    near_duplicates = [
        variant
        for line, variant in variants
        if variant != line and is_similar(line, variant, 85)
    ]
    result_df = drop_repeated_lines(
        documents(spark, [(1, "\n".join(originals)), (2, "\n".join(near_duplicates))])
    )
    dropped_counts = dict(result_df.select("doc_id", "n_lines_dropped").collect())
    assert dropped_counts[1] == 0
    assert dropped_counts[2] >= 0.9 * len(near_duplicates) > 300


def get_dropped_line_counts(spark, originals, variants):
    result_df = drop_repeated_lines(
        documents(spark, [(1, "\n".join(originals)), (2, "\n".join(variants))])
    )
    return [row.n_lines_dropped for row in result_df.orderBy("doc_id").collect()]


def test_deduplicates_long_lines_at_max_edit_distance(spark):
    rng = random.Random(18)
    originals = [
        random_text(rng, n) for n in (200, 213, 322, 1_000, 5_000) for _ in range(6)
    ]
    variants = []
    # Build synthetic near-duplicates by replacing or inserting words. Insertions move some lines to another length class.
    for i, words in enumerate(map(str.split, originals)):
        for position in rng.sample(range(len(words)), len(words) * 15 // 100):
            words[position] = (
                f"{words[position]} new{position}" if i % 2 else f"new{position}"
            )
        variants.append(" ".join(words))
    assert get_dropped_line_counts(spark, originals, variants) == [0, len(variants)]


def test_deduplicates_short_lines_with_character_edits(spark):
    rng = random.Random(19)
    lines = [
        line
        for n_words in range(2, 7)
        for _ in range(60)
        if len(line := random_text(rng, n_words)) >= 7
    ]
    # Build synthetic typos by replacing or deleting one character.
    positions = [rng.randrange(len(line)) for line in lines]
    typos = [
        line[:n] + rng.choice(["0", ""]) + line[n + 1 :]
        for line, n in zip(lines, positions)
    ]
    numbers = " ".join(map(str, range(100, 140)))
    lines += ["Copyright 2023 Example Corp", "to be or not to be", numbers]
    typos += [
        "Copyright 2024 Example Corp",
        "to be or not to go",
        numbers.replace("7", "0"),
    ]
    assert get_dropped_line_counts(spark, lines, typos) == [0, len(typos)]


def test_deduplicates_long_line_with_typo_in_every_fifth_word(spark):
    line = random_text(random.Random(20), 300)
    # The typos are synthetic.
    typos = " ".join(
        word if n % 5 else word[:-1] + "0" for n, word in enumerate(line.split())
    )
    assert get_dropped_line_counts(spark, [line], [typos]) == [0, 1]


def test_templated_line_clustering_matches_brute_force(spark):
    rng = random.Random(15)
    lines = {
        "posted at " + " ".join(str(rng.randrange(100, 102)) for _ in range(9))
        for _ in range(110)
    }
    rows = list(enumerate(sorted(lines, key=lambda line: line[::-1])))
    result_df = drop_repeated_lines(
        documents(spark, rows), SimilarityConfig(percent=97)
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines_dropped"),
        list(brute_force_deduplicate_lines(rows, SimilarityConfig(percent=97))),
    )


def test_cheap_filters_run_before_edit_distance(spark, monkeypatch):
    conditions = []

    def stored_pairs_spy(pairs_df, *args):
        conditions.extend(
            line
            for line in get_query_plan(pairs_df).splitlines()
            if "levenshtein" in line
        )
        return _stored_pairs(pairs_df, *args)

    monkeypatch.setattr("meterhouse.llm.lines._stored_pairs", stored_pairs_spy)
    assert get_dropped_line_counts(
        spark, ["chapter 1"], ["chapter 2", "chapter 3"]
    ) == [0, 2]
    assert conditions
    assert all(
        line.rindex("bit_count") < line.index("levenshtein") for line in conditions
    )


def test_handles_edge_case_rows_and_very_long_lines(spark):
    rng = random.Random(10)
    long_line = random_text(rng, 80_000, 10**6)
    repeated_lines = "\n".join(["same"] * 50_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "Hello!\nmine"),
        (3, "hello"),
        (4, "HELLO.\r"),
        (5, "a\na"),
        (5, "a\na"),
    ]
    rows += [(6, long_line), (7, long_line + "s\nrest"), (8, repeated_lines)]
    docs = documents(spark, rows)
    result_df = drop_repeated_lines(docs)
    assert result_df.columns == [*docs.columns, "n_lines_dropped"]
    expected = [
        (1, None, 0),
        (2, "", 0),
        (None, "mine", 1),
        (3, "hello", 0),
        (4, "", 1),
        (5, "a", 1),
        (5, "a", 1),
    ]
    expected += [(6, long_line, 0), (7, "rest", 1), (8, "same", 49_999)]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines_dropped", "dropped"),
        [(*row, "dropped") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_edit_similarity_fast_paths_match_reference(spark):
    rng = random.Random(11)
    lines = [
        random_text(rng, rng.randint(1, 60), rng.choice([2, 20])) for _ in range(600)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randint(0, 14))) for line in lines
    ]
    result_df = table(spark, pairs, "a string, b string").select(
        "*", is_edit_similar(F.col("a"), F.col("b"), 85)
    )
    assert_rows_equal(result_df, [(a, b, is_similar(a, b, 85)) for a, b in pairs])
