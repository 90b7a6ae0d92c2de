import random
from itertools import combinations, count

import pytest

from creditloom.llm import jaccard
from creditloom.llm.components import connected_components
from tests.support import collect_tuples

TEMPLATE = list(range(100))


@pytest.fixture
def own():
    """Return a factory for unique shingles that appear in no other set."""
    shingle_ids = count(1000)
    return lambda size: [next(shingle_ids) for _ in range(size)]


@pytest.fixture
def link(spark, tmp_path, monkeypatch):
    """Return a function that clusters one group of sets, by default in blocks of about five sets.

    It returns the connected components and the number of rows sent to tiles.
    """
    original_tile_links = jaccard._tile_links

    def run(sets, block_shingles=600):
        tile_row_counts = []

        def tile_links_spy(tiles, percent):
            tile_row_counts.append(tiles.count())
            return original_tile_links(tiles, percent)

        monkeypatch.setattr(jaccard, "_tile_links", tile_links_spy)
        rows = [
            (0, doc_id, shingles, len(shingles)) for doc_id, shingles in enumerate(sets)
        ]
        shingles_df = spark.createDataFrame(
            rows, "group bigint, doc_id bigint, shingles array<bigint>, size int"
        )
        edges = jaccard.find_exact_edges(shingles_df, 85, block_shingles, str(tmp_path))
        return collect_tuples(connected_components(edges)), sum(tile_row_counts)

    return run


def brute_force_components(sets):
    components = {doc_id: {doc_id} for doc_id in range(len(sets))}
    for (a, left), (b, right) in combinations(enumerate(map(set, sets)), 2):
        if 100 * len(left & right) >= 85 * len(left | right):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members))
        for doc_id, members in sorted(components.items())
        if doc_id != min(members)
    ]


def test_documents_sharing_one_template_skip_tiling(link, own):
    sets = [TEMPLATE + own(5 + index % 12) for index in range(300)]
    assert link(sets) == (brute_force_components(sets), 0)


def test_low_overlap_sets_are_compared_only_with_high_overlap_sets(link, own):
    sets = [TEMPLATE + own(13) for _ in range(300)]
    sets += [sets[0] + own(1), sets[1] + own(1)]
    components, n_tile_rows = link(sets)
    assert components == [(300, 0), (301, 1)]
    assert n_tile_rows <= 4 * len(sets)


def test_components_match_brute_force_for_mixed_sets(link, own):
    rng, sets = random.Random(4), []
    for shift in (0, 0, 0, 6, 14, 40):
        common = [*range(shift, shift + 100), *own(rng.randint(0, 8))]
        sets += [
            rng.sample(common, len(common) - rng.randint(0, 6))
            + own(rng.randint(0, 17))
            for _ in range(30)
        ]
    rng.shuffle(sets)
    assert link(sets)[0] == brute_force_components(sets)


def test_shuffle_volume_scales_about_linearly_for_templated_documents(link):
    rng, tile_row_counts = random.Random(5), []

    def make_templated_doc():
        field_offsets = [1000 * field + 5 * rng.randrange(7) for field in range(1, 7)]
        return TEMPLATE + [offset + i for offset in field_offsets for i in range(5)]

    for size in (400, 800):
        sets = [make_templated_doc() for _ in range(size)]
        components, n_tile_rows = link(sets, block_shingles=4000)
        assert len(components) > 10 and components == brute_force_components(sets)
        tile_row_counts.append(n_tile_rows)
    # Without splitting, the larger group would span 26 blocks and each document would be shuffled once per block.
    assert (
        tile_row_counts[1] <= 2.4 * tile_row_counts[0]
        and tile_row_counts[1] <= 26 * 800 / 3
    )
