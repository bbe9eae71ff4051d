"""Tests for seeded defect injection and duplicate clustering, which plain SQL cannot express."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from martloom.model.extracts import Extracts
from martloom.operators.literals import literal_table
from martloom.quality import queries
from martloom.quality.defects import TYPICAL_DEFECTS, DefectInjector
from martloom.quality.duplicates import duplicate_clusters
from martloom.storage.tables import VersionedTable
from tests.support.compare import assert_frames_equal, assert_rows_equal
from tests.support.tables import read_rows

COLUMN_CORRUPTIONS = {
    ("sales", "product_code"): (0.04, lambda old: old.upper().replace("-", "_")),
    ("sales", "units_sold"): (0.03, lambda old: old if "-" in old else f"-{old}"),
    ("sales", "region"): (0.05, lambda old: None),
    ("sales", "gross_revenue"): (0.04, lambda old: f"{old} USD"),
    ("inventory", "product_code"): (0.05, lambda old: old.lower().replace("-", ".")),
    ("inventory", "stock_on_hand"): (0.04, lambda old: None),
}

PRODUCT_NAMES_SCHEMA = "product_code string, product_name string, supplier string, total_net_revenue double"


def test_defect_injection_matches_rates_and_changes_only_reported_cells(
    spark, medium_dir, folder
):
    changes = queries.inject_defects(spark, medium_dir, folder.path).collect()
    tables = {
        feed: {
            row["src_order"]: row for row in read_rows(medium_dir, f"{feed}_extract")
        }
        for feed in TYPICAL_DEFECTS
    }
    change_counts = Counter((change.source, change.column_name) for change in changes)
    for (feed, column), (rate, _) in COLUMN_CORRUPTIONS.items():
        expected = len(tables[feed]) * rate
        assert (
            abs(change_counts[feed, column] - expected) <= 5 * math.sqrt(expected) + 1
        )

    for feed, src_order, column, old, new in changes:
        assert old == tables[feed][src_order][column]
        assert new == (
            None if old is None else COLUMN_CORRUPTIONS[feed, column][1](old)
        )
        tables[feed][src_order][column] = new
    for feed, rows in tables.items():
        corrupted_table = VersionedTable(folder / "damaged" / feed).read().toArrow()
        assert {row["src_order"]: row for row in corrupted_table.to_pylist()} == {
            src_order: {name: row[name] for name in corrupted_table.column_names}
            for src_order, row in rows.items()
        }


def test_defect_injection_depends_on_seed_not_partitioning(spark, awkward_dir):
    raw_df = Extracts(spark, awkward_dir).raw("sales")
    injector, reseeded_injector = (
        DefectInjector("sales", TYPICAL_DEFECTS["sales"], seed) for seed in (1, 2)
    )
    assert_frames_equal(
        injector.changes(raw_df.repartition(5)), injector.changes(raw_df)
    )
    assert set(reseeded_injector.changes(raw_df).collect()) != set(
        injector.changes(raw_df).collect()
    )


def within_one_edit(left, right):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def cluster_by_brute_force(products):
    products = [row for row in products if row.product_code is not None]
    names = {
        row: " ".join((row.product_name or "").lower().split()) for row in products
    }
    clusters = {row: {row} for row in products}
    for left, right in combinations(products, 2):
        same_supplier = left.supplier is not None and left.supplier == right.supplier
        both_named = names[left] and names[right]
        if same_supplier and both_named and within_one_edit(names[left], names[right]):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            row.product_code,
            min(member.product_code for member in members),
            len(members),
            sum((member.total_net_revenue or 0.0) for member in members),
        )
        for row, members in clusters.items()
    ]


def test_duplicate_clusters_match_brute_force_for_all_edit_types(spark):
    rng, long_text = Random(5), "lorem ipsum " * 300
    names = ["".join(rng.choices("abC😀 ", k=rng.randrange(7))) for _ in range(250)]
    names += [
        None,
        None,
        f"{long_text}a",
        f"{long_text}b",
        f"x{long_text}b",
        f"{long_text}zzz",
    ]
    suppliers = [rng.choice(["S1", "S2", "s1", None]) for _ in range(250)] + ["S1"] * 6
    codes = [None, *(f"P{n}" for n in rng.sample(range(999), 255))]
    rows = [
        (*product, rng.choice([None, 1.5])) for product in zip(codes, names, suppliers)
    ]
    products_df = literal_table(spark, rows, PRODUCT_NAMES_SCHEMA)
    expected = cluster_by_brute_force(products_df.collect())
    assert max(size for _, _, size, _ in expected) > 10
    assert_rows_equal(duplicate_clusters(products_df).collect(), expected)


def test_duplicate_clusters_detect_edit_anywhere_in_long_name(spark):
    name = "".join(Random(2).choices("abcdefgh", k=512))
    variants = [
        name[:pos] + inserted + name[pos + num_removed :]
        for pos in (0, 254, 255, 256, 257, 511, 512)
        for inserted, num_removed in (("x", 0), ("x", 1), ("", 1), ("xy", 1))
    ]
    rows = [(f"P{n}", variant, f"S{n}", 1.0) for n, variant in enumerate(variants)]
    rows += [(f"Q{n}", name, f"S{n}", 1.0) for n in range(len(variants))]
    products_df = literal_table(spark, rows, PRODUCT_NAMES_SCHEMA)
    expected = cluster_by_brute_force(products_df.collect())
    assert_rows_equal(duplicate_clusters(products_df).collect(), expected)


@pytest.mark.usefixtures("as_if_large")
def test_stored_catalog_clusters_match_brute_force(spark, medium_dir):
    expected = cluster_by_brute_force(
        Extracts(spark, medium_dir).product_sales.collect()
    )
    assert_rows_equal(
        queries.duplicate_product_clusters(spark, medium_dir).collect(), expected
    )
