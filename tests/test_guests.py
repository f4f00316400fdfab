"""Test guest grouping, deduplication and approximate aggregates against brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_letters, digits

from stayledger.jobs.billing.balances import folio_balance
from stayledger.jobs.billing.ledgers import approx_balance_quantiles
from stayledger.jobs.guests import register
from stayledger.operators import guests
from tests.brute_force import components, distinct_companions, edit_distance
from tests.support import (
    index_by_id,
    to_money,
    day,
    sort_rows,
    read_published_table,
    stored,
    collect_sorted_tuples,
    write_extract,
)


def people(folio) -> set:
    return {folio["partner_id"], *distinct_companions(folio)} - {None}


def test_travel_groups(spark, extract):
    partner_ids = set(index_by_id(stored(extract, "partners")))
    parties = [
        people(f) & partner_ids
        for f in stored(extract, "folios")
        if f["state"] != "cancel"
    ]
    groups = components(parties)
    sizes = Counter(groups.values())
    assert collect_sorted_tuples(register.travel_groups(spark, extract)) == sort_rows(
        (partner_id, group, sizes[group]) for partner_id, group in groups.items()
    )


def test_guest_deduplication_matches_on_identifiers_and_ignores_placeholders(
    spark, extract
):
    partners = index_by_id(stored(extract, "partners"))
    ids_by_match_key = defaultdict(list)
    for partner_id, partner in partners.items():
        vat = "".join(
            c for c in partner["vat"] or "" if c in ascii_letters + digits
        ).upper()
        phone = "".join(c for c in partner["phone"] or "" if c in digits)
        for match_key in enumerate(
            [vat, phone, (partner["email"] or "").strip(" ").lower()]
        ):
            ids_by_match_key[match_key].append(partner_id)
    linked_ids = [
        ids for (_, value), ids in ids_by_match_key.items() if value and len(ids) <= 10
    ]
    master_ids = components(linked_ids + [[partner_id] for partner_id in partners])
    sizes = Counter(master_ids.values())
    folio_counts = Counter(
        master_ids.get(folio["partner_id"]) for folio in stored(extract, "folios")
    )
    assert collect_sorted_tuples(
        register.merge_duplicate_guests(spark, extract)
    ) == sort_rows(
        (partner_id, master_id, sizes[master_id], folio_counts[master_id])
        for partner_id, master_id in master_ids.items()
    )


def test_similar_guest_names_finds_all_pairs(spark, extract):
    partners_by_birth_date = defaultdict(list)
    for partner in stored(extract, "partners"):
        name = " ".join(filter(None, (partner["name"] or "").lower().split(" ")))
        if name and partner["birthday_date"]:
            partners_by_birth_date[partner["birthday_date"]].append(
                (partner["partner_id"], name)
            )
    assert collect_sorted_tuples(
        register.similar_guest_names(spark, extract)
    ) == sort_rows(
        (left[0], right[0], distance)
        for candidates in partners_by_birth_date.values()
        for left, right in combinations(sorted(candidates), 2)
        if (distance := edit_distance(left[1], right[1])) <= 2
    )


def assert_approx_guest_counts(result_df, source_dir):
    guests_by_group = defaultdict(set)
    for folio in stored(source_dir, "folios"):
        hotel = folio["warehouse_id"]
        checkin = folio["checkin_date"]
        if (
            folio["state"] != "cancel"
            and hotel is not None
            and checkin
            and people(folio)
        ):
            month = checkin.date().replace(day=1)
            for group in (
                ("month", hotel, month),
                ("hotel", hotel, None),
                ("chain", None, None),
            ):
                guests_by_group[group] |= people(folio)
    rows = collect_sorted_tuples(result_df)
    assert [row[:3] for row in rows] == sort_rows(guests_by_group)
    for *group, estimate in rows:
        exact_count = len(guests_by_group[tuple(group)])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_approx_quantiles(spark, source_dir):
    states = {
        folio["folio_id"]: folio["state"] for folio in stored(source_dir, "folios")
    }
    balances_by_group = defaultdict(list)
    outstanding_df = folio_balance(spark, source_dir).where("amount_balance > 0")
    for balance, currency, folio_id in collect_sorted_tuples(
        outstanding_df, "amount_balance", "currency", "folio_id"
    ):
        balances_by_group[currency, states[folio_id]].append(balance)
    rows = collect_sorted_tuples(approx_balance_quantiles(spark, source_dir))
    assert [row[:3] for row in rows] == sort_rows(
        (*key, len(v)) for key, v in balances_by_group.items()
    )
    for currency, state, count, *estimates in rows:
        sorted_balances = balances_by_group[currency, state]
        tolerance = 0.002 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_balances, estimate) + 1
            max_rank = bisect_right(sorted_balances, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_estimates_are_within_error_bounds(spark, extract):
    assert_approx_guest_counts(register.approx_distinct_guests(spark, extract), extract)
    assert_approx_quantiles(spark, extract)


def test_estimates_are_within_error_bounds_for_high_cardinality_groups(spark, tmp_path):
    folios = [
        {
            "folio_id": n,
            "partner_id": n % 45_000,
            "warehouse_id": n % 2,
            "checkin_date": day(n % 50),
            "amount_untaxed": to_money("9000000000000000.01")
            + to_money(n * 7919 % 60_000) / 100,
        }
        for n in range(60_000)
    ]
    source = write_extract(tmp_path / "in", folios=folios)
    estimates_df = register.approx_distinct_guests(spark, source, tmp_path / "out")
    assert_approx_guest_counts(estimates_df, source)
    assert_approx_quantiles(spark, source)

    hotel_sketches_df = read_published_table(
        spark, tmp_path / "out", "guest_sketches"
    ).where("warehouse_id = 0")
    hotel_estimate = (
        guests.approx_distinct_guests(hotel_sketches_df)
        .where("scope = 'chain'")
        .first()["people"]
    )
    assert abs(hotel_estimate - 22_500) < 0.05 * 22_500

    repeat_folios = [
        folio | {"folio_id": -1 - folio["folio_id"]} for folio in reversed(folios)
    ]
    doubled_source = write_extract(tmp_path / "twice", folios=repeat_folios + folios)
    assert collect_sorted_tuples(
        register.approx_distinct_guests(spark, doubled_source)
    ) == collect_sorted_tuples(estimates_df)
