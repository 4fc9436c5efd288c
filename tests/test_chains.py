"""Compare sample chain walks and segments with sequential reference implementations."""

import random

import pytest

from roadworthy.plans import audits
from tests.compare import assert_same_rows
from tests.fleets import make_rows


def reference_chain_walk(scenes, samples):
    by_token = {sample["token"]: sample for sample in samples}
    for scene in scenes:
        visited, link = [], scene["first_sample_token"]
        while link in by_token and by_token[link]["scene_token"] == scene["token"]:
            if link in visited:
                break
            visited.append(link)
            link = by_token[link]["next"]
        if not link:
            reason = "end"
        elif link not in by_token:
            reason = "dangling"
        else:
            reason = "cycle" if link in visited else "other_scene"
        for position, token in enumerate(visited, start=1):
            stop_reason = reason if position == len(visited) else None
            yield scene["token"], token, position, stop_reason, token == scene[
                "last_sample_token"
            ]


def reference_chain_segments(samples):
    segment_by_token = {sample["token"]: [sample] for sample in samples}
    for sample in samples:
        for link in (sample["prev"], sample["next"]):
            segment, linked_segment = segment_by_token[
                sample["token"]
            ], segment_by_token.get(link)
            if linked_segment is not None and linked_segment is not segment:
                segment += linked_segment
                segment_by_token.update(
                    {member["token"]: segment for member in linked_segment}
                )
    for token, members in segment_by_token.items():
        if token == min(member["token"] for member in members):
            timestamps = [member["timestamp"] for member in members]
            scenes = {member["scene_token"] for member in members}
            yield token, len(members), len(scenes), min(timestamps), max(timestamps)


@pytest.fixture(scope="module")
def tangle():
    """Build a long cycle with unordered timestamps, a fan-in, and short chains with bad links."""
    rng = random.Random(11)
    samples = [
        (f"loop-{n}", "loop", rng.randrange(9), "", f"loop-{n + 1}") for n in range(300)
    ]
    samples.append(("loop-300", "loop", 0, None, "loop-120"))
    samples += [(f"funnel-{n}", "funnel", n, "lost", "funnel-20") for n in range(60)]
    scene_tokens = [f"scene{number}" for number in range(60)]
    for scene in scene_tokens:
        for n in range(8):
            bad_links = ["", None, "lost", f"{rng.choice(scene_tokens)}-3"]
            bad_links += [f"{scene}-{rng.randrange(8)}" for _ in range(8)]
            links = [f"{scene}-{n - 1}", f"{scene}-{(n + 1) % 8}"]
            links = [
                rng.choice(bad_links) if rng.random() < 0.25 else link for link in links
            ]
            samples.append((f"{scene}-{n}", scene, n, *links))
    headers = [
        (scene, f"{scene}-{rng.choice([0, 0, 4, 9])}", f"{scene}-7")
        for scene in ["loop", "funnel", *scene_tokens]
    ]
    return {
        "scenes": make_rows("token first_sample_token last_sample_token", *headers),
        "samples": make_rows("token scene_token timestamp prev next", *samples),
    }


def test_chain_walk_matches_reference(spark, folder_with, tangle):
    expected = list(reference_chain_walk(**tangle))
    assert {row[3] for row in expected} == {
        None,
        "end",
        "dangling",
        "other_scene",
        "cycle",
    }
    assert_same_rows(audits.sample_chain_walk(spark, folder_with(**tangle)), expected)


def test_chain_segments_match_reference(spark, folder_with, tangle):
    segments_df = audits.sample_chain_segments(spark, folder_with(**tangle))
    assert_same_rows(segments_df, reference_chain_segments(tangle["samples"]))
