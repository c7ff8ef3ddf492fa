"""Test the tables written by audit and repair jobs, in addition to the metrics they return."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from gablework.expected import load_expected_sql
from gablework.plans.quality.audit import audit_database
from gablework.plans.quality.keys import check_primary_keys
from gablework.schema import FAVORITES, IMAGES, INQUIRIES, LISTINGS, TABLES, USERS
from tests.support import (
    assert_same_table,
    sort_by_id,
    fold,
    read_published_rows,
    run_sql,
    read_stored_rows,
    make_user,
    write_tables,
)


@pytest.mark.runs("audit_database")
def test_audit_writes_all_violations_and_verdict(spark, run):
    job_run = run("audit_database")
    violations = read_published_rows(spark, f"{job_run.output}/violations")
    violation_keys = {
        (row["table_name"], row["rule_kind"], row["row_id"]) for row in violations
    }
    assert len(violation_keys) == sum(row["bad_rows"] for row in job_run.rows)
    verdict = {"verdict": "failed", "violation_count": len(violations)}
    assert read_published_rows(spark, f"{job_run.output}/verdict") == [verdict]


@pytest.mark.parametrize("job", [audit_database, check_primary_keys])
def test_checks_handle_duplicate_ids_null_ids_and_empty_tables(spark, tmp_path, job):
    users = [
        make_user(1),
        make_user(5, "a"),
        make_user(5, "b", "b@example.com"),
        make_user(None),
    ]
    input_dir = write_tables(tmp_path, users=users)
    assert_same_table(
        job(spark, input_dir).toArrow(),
        run_sql(input_dir, load_expected_sql(job.__name__)),
    )


@pytest.mark.runs("remove_orphans")
def test_remove_orphans_accounts_for_all_rows_and_leaves_no_orphans(spark, run, tables):
    job_run = run("remove_orphans")
    outcomes = {
        (row["table_name"], row["row_id"]): row["outcome"] for row in job_run.rows
    }
    stored_rows = {
        spec: read_stored_rows(spark, job_run.output, spec) for spec in TABLES
    }
    assert stored_rows[USERS] == sort_by_id(tables["users"])
    for spec in TABLES[1:]:
        retained, removed = [], []
        for row in sort_by_id(tables[spec.name]):
            outcome = outcomes.get((spec.name, row[spec.key]))
            updates = {"agent_id": None} if outcome == "agent_cleared" else {}
            (removed if outcome == "removed" else retained).append(row | updates)
        assert stored_rows[spec] == retained
        assert (
            sort_by_id(
                read_published_rows(spark, f"{job_run.output}/_removed/{spec.name}")
            )
            == removed
        )
        for fk in spec.foreign_keys:
            valid_ids = {None, *(row[fk.parent.key] for row in stored_rows[fk.parent])}
            assert {row[fk.column] for row in retained} <= valid_ids


@pytest.mark.runs("renumber_ids")
def test_renumbering_changes_only_ids(spark, run, tables):
    new_ids = {
        spec: {
            row[spec.key]: n for n, row in enumerate(sort_by_id(tables[spec.name]), 1)
        }
        for spec in TABLES
    }
    for spec in TABLES:
        key_targets = {spec.key: spec} | {
            fk.column: fk.parent for fk in spec.foreign_keys
        }
        expected = [
            row
            | {
                name: new_ids[target].get(row[name])
                for name, target in key_targets.items()
            }
            for row in sort_by_id(tables[spec.name])
        ]
        assert read_stored_rows(spark, run("renumber_ids").output, spec) == expected


@pytest.mark.runs("repair_image_slots")
def test_repair_image_slots_preserves_other_columns(spark, run, tables):
    job_run = run("repair_image_slots")
    slots = {row["img_id"]: row["img_order"] for row in job_run.rows}
    images = [
        row for row in sort_by_id(tables["property_images"]) if row["img_id"] in slots
    ]
    expected = [row | {"img_order": slots[row["img_id"]]} for row in images]
    assert read_stored_rows(spark, job_run.output, IMAGES) == expected


@pytest.mark.runs("merge_duplicate_accounts", "duplicate_account_groups")
def test_merging_accounts_remaps_all_user_foreign_keys(spark, run, tables):
    output = run("merge_duplicate_accounts").output
    groups = run("duplicate_account_groups").rows
    id_mapping = {
        row["user_id"]: row["group_id"]
        for row in groups
        if row["user_id"] != row["group_id"]
    }
    merge_log = read_published_rows(spark, f"{output}/_merged_accounts")
    assert {row["dropped_id"]: row["kept_id"] for row in merge_log} == id_mapping
    for spec in TABLES:
        fk_columns = [fk.column for fk in spec.foreign_keys if fk.parent is USERS]
        expected = [
            row | {name: id_mapping.get(row[name], row[name]) for name in fk_columns}
            for row in sort_by_id(tables[spec.name])
            if spec is not USERS or row["user_id"] not in id_mapping
        ]
        if spec is FAVORITES:
            expected = sort_by_id(
                {(r["user_id"], r["property_id"]): r for r in expected[::-1]}.values()
            )
        assert read_stored_rows(spark, output, spec) == expected


@pytest.mark.runs("repair_database", "merge_duplicate_accounts")
def test_repair_database_matches_sequential_repair_steps(spark, run, tables):
    job_run = run("repair_database")
    merged_dir = run("merge_duplicate_accounts").output
    metrics = {row["table_name"]: row for row in job_run.rows}
    valid_ids = {}
    for spec in TABLES:
        rows = read_stored_rows(spark, merged_dir, spec)
        for fk in spec.foreign_keys:
            if fk.column == "agent_id":
                rows = [
                    r if r["agent_id"] in valid_ids[USERS] else r | {"agent_id": None}
                    for r in rows
                ]
            else:
                rows = [row for row in rows if row[fk.column] in valid_ids[fk.parent]]
        if spec is LISTINGS:
            rows = [row | {"status": row["status"] or "active"} for row in rows]
        if spec is IMAGES:
            galleries = defaultdict(dict)
            for row in sorted(rows, key=lambda row: row["img_order"]):
                gallery = galleries[row["property_id"]]
                gallery.setdefault(
                    fold(row["img_url"]), row | {"img_order": len(gallery) + 1}
                )
            rows = sort_by_id(
                row for gallery in galleries.values() for row in gallery.values()
            )
        valid_ids[spec] = {row[spec.key] for row in rows}
        assert read_stored_rows(spark, job_run.output, spec) == rows
        assert metrics[spec.name]["rows_before"] == len(tables[spec.name])
        assert metrics[spec.name]["rows_after"] == len(rows)
    # Violations left in the edge-case rows: a blank account and a second blank name, three
    # invalid listing values, and an inquiry without contact details.
    assert [metrics[spec.name]["violations_left"] for spec in TABLES] == [2, 3, 0, 0, 1]


@pytest.mark.runs("sample_consistent_subset")
def test_subset_contains_ten_percent_of_listings_and_only_related_rows(
    spark, run, tables
):
    job_run = run("sample_consistent_subset")
    subset = {spec: read_stored_rows(spark, job_run.output, spec) for spec in TABLES}
    sampled_ids = {row["property_id"] for row in subset[LISTINGS]}
    n = len(tables["listings"])
    assert abs(len(sampled_ids) - n / 10) <= 2 * math.sqrt(n)
    user_ids = set()
    for spec in (LISTINGS, IMAGES, FAVORITES, INQUIRIES):
        assert subset[spec] == sort_by_id(
            r for r in tables[spec.name] if r["property_id"] in sampled_ids
        )
        user_ids |= {
            r.get(name)
            for r in subset[spec]
            for name in ("owner_id", "user_id", "agent_id")
        }
    assert subset[USERS] == sort_by_id(
        row for row in tables["users"] if row["user_id"] in user_ids
    )
    reported_keys = sorted((row["table_name"], row["row_id"]) for row in job_run.rows)
    assert reported_keys == sorted(
        (spec.name, row[spec.key]) for spec in TABLES for row in subset[spec]
    )


@pytest.mark.runs("quarantine_invalid_rows")
def test_quarantine_deduplicates_and_normalizes_valid_rows(spark, run, tables):
    job_run = run("quarantine_invalid_rows")
    invalid_keys = {(row["table_name"], row["seq"]) for row in job_run.rows}
    for spec in TABLES:
        valid_rows = {
            r["seq"]: r
            for r in tables[spec.delivery]
            if (spec.delivery, r["seq"]) not in invalid_keys
        }
        enum_columns = [column.name for column in spec.columns if column.choices]
        expected = [
            r | {name: fold(r[name]).lower() for name in enum_columns}
            for r in valid_rows.values()
        ]
        assert sort_by_id(
            read_published_rows(spark, f"{job_run.output}/clean/{spec.delivery}")
        ) == sort_by_id(expected)
