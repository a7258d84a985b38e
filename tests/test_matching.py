import random

import pytest

from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.matching import double_logging, groups, merging, names, sql
from kithbook.schema import CONTACTS, CUSTOMERS, INTERACTIONS, LEADS, ORDERS
from kithbook.sources.tables import read_table
from tests.support import assert_matches_sql, collect_row_counts, collect_rows

STATED_IN_SQL = {
    double_logging.double_logged_interactions: sql.DUPLICATE_INTERACTIONS,
    merging.merge_duplicate_contacts: sql.MERGED_CONTACTS,
    groups.duplicate_contact_groups: sql.CONTACT_GROUPS,
    names.similar_contact_names: sql.SIMILAR_NAME_PAIRS,
}


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_matches_sql(comparisons, query):
    comparisons[query].result()


def test_removes_all_duplicate_interactions_and_preserves_other_rows(
    spark, awkward, output
):
    duplicates_df = double_logging.double_logged_interactions(spark, awkward, output)
    deduped_dir = f"{output}/double_logged_interactions"
    expected_df = read_table(spark, awkward, INTERACTIONS).join(
        duplicates_df, "id", "left_anti"
    )
    assert collect_row_counts(
        read_table(spark, deduped_dir, INTERACTIONS)
    ) == collect_row_counts(expected_df)
    assert double_logging.double_logged_interactions(spark, deduped_dir).isEmpty()


def test_merge_reassigns_related_rows_to_surviving_contact(spark, tables, output):
    source = tables(
        contacts=[{"email": email} for email in ("é@x", " É@X", "é@x ", "", " ")],
        customers=[{"contact_id": 3}, {"contact_id": 2}],
        customer_orders=[{"customer_id": 1}, {"customer_id": 2}],
        leads=[{"contact_id": 1}, {"contact_id": 3}],
        interactions=[{"contact_id": 2}],
    )
    assert collect_rows(merging.merge_duplicate_contacts(spark, source, output)) == [
        (1, 2, 1, 1, 2, 2)
    ]
    merged_dir = f"{output}/merge_duplicate_contacts"

    def read_merged(table, *columns):
        return sorted(
            collect_rows(read_table(spark, merged_dir, table), "id", *columns)
        )

    assert read_merged(CONTACTS) == [(1,), (4,), (5,)]
    assert read_merged(CUSTOMERS, "contact_id") == [(1, 1)]
    assert read_merged(INTERACTIONS, "contact_id") == [(1, 1)]
    assert read_merged(LEADS, "contact_id", "updated_at") == [
        (1, 1, None),
        (2, 1, DEFAULT_CLOCK),
    ]
    assert read_merged(ORDERS, "customer_id", "updated_at") == [
        (1, 1, None),
        (2, 1, DEFAULT_CLOCK),
    ]
    assert merging.merge_duplicate_contacts(spark, merged_dir).isEmpty()


def test_transitive_email_and_phone_matches_form_one_group(spark, tables):
    ids = random.Random(0).sample(range(10, 5000), 2000)
    linked_contacts = [
        {
            "id": contact_id,
            "email": f"p{n // 2}@x" + " " * (n % 2),
            "phone": f"555{(n + 1) // 2:05}",
        }
        for n, contact_id in enumerate(ids)
    ]
    groups_df = groups.duplicate_contact_groups(spark, tables(contacts=linked_contacts))
    assert collect_row_counts(groups_df, "group_id", "group_size") == {
        (min(ids), 2000): 2000
    }


def test_blocking_common_names_yields_each_pair_once(spark, tables):
    rng = random.Random(0)
    contact_names = [
        "".join(rng.choices("aé𝄞", k=rng.randint(1, 4))) for _ in range(150)
    ]
    source = tables(
        contacts=[{"name": name, "company": "Acme"} for name in contact_names]
    )
    pairs_df = names.similar_contact_names(spark, source, contacts_per_block=3)
    assert_matches_sql(pairs_df, sql.SIMILAR_NAME_PAIRS, source)
