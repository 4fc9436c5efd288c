import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roadworthy.llm.hamming import find_hamming_links
from roadworthy.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import reference_connected_components, prose


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def groups_by_brute_force(values, max_distance):
    pairs = combinations(range(len(values)), 2)
    links = [
        (a, b)
        for a, b in pairs
        if hamming_distance(values[a], values[b]) <= max_distance
    ]
    return reference_connected_components(len(values), links)


def test_fingerprint_is_bitwise_majority_of_spark_shingle_hashes(spark):
    texts = ["", " \t", "One", "a b c d e", "A\x0bb\x0cÉ\xa0x\x1cy\r\nd  e f"]
    for text in [*texts, "la " * 70_000 + "end"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode())
        shingles = [
            " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
        ]
        df = spark.createDataFrame([(shingles,)], "shingles array<string>").coalesce(1)
        (hashes,) = df.select(F.transform("shingles", lambda s: F.xxhash64(s))).first()
        bits = [
            bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        ]
        assert compute_fingerprint(text.encode()) % 2**64 == sum(
            1 << bit for bit in bits
        )


@pytest.mark.parametrize(
    ("max_distance", "per_cell"),
    [(4, 10**6), (4, 3000), (3, 10**4), (1, 500), (0, 500)],
)
def test_ball_hashing_components_match_brute_force(spark, max_distance, per_cell):
    rng = random.Random(6)
    values = [0, 2**63, 2**64 - 1] + [rng.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(rng.choice(values) ^ flip_mask)
    values = sorted({value - 2**63 for value in values})
    df = spark.createDataFrame([(value,) for value in values], "value long")
    links = find_hamming_links(df, max_distance, per_cell).collect()
    actual = reference_connected_components(
        len(values), [tuple(map(values.index, link)) for link in links]
    )
    assert actual == groups_by_brute_force(values, max_distance)


def test_near_duplicate_groups_match_brute_force(documents, at_scale):
    rng = random.Random(7)
    texts = [prose(rng, 300) for _ in range(15)]
    for _ in range(60):
        texts.append(f"{rng.choice(texts)} {prose(rng, rng.randint(0, 12))}")
    texts += [None, "", " ", prose(rng, 100_000)] + [texts[3]] * 40
    fingerprints = [compute_fingerprint((text or "").encode()) for text in texts]
    hex_digests = [f"{value % 2**64:016x}" for value in fingerprints]
    expected = list(
        zip(range(len(texts)), hex_digests, groups_by_brute_force(fingerprints, 4))
    )
    assert sorted(find_near_duplicate_groups(documents(texts)).collect()) == expected
    assert 16 < len({row[2] for row in expected}) < len(set(fingerprints))


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (5, "a"),
        (2, "A"),
        (2, "A"),
        (None, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
    ]
    rows += [(7, None), (8, "")]
    colliding_cols = dict.fromkeys(
        ["row_key", "id", "node", "group", "count"], F.lit("mine")
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        colliding_cols
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, "A"), (2, "b"), (7, None), (None, "c")]
    assert_same_rows(deduplicated_df, [(*row, *["mine"] * 5) for row in expected])
    labels = [
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    expected = [(2, 2)] * 3 + [(5, 2), (7, 7), (8, 7), (None, 2)] + [(None, None)] * 2
    assert sorted(labels, key=repr) == expected


def test_empty_input(documents):
    assert find_near_duplicate_groups(documents([])).count() == 0
