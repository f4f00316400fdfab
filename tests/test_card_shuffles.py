"""Tests that registration card jobs avoid shuffle skew when most guests have a null company id."""

from hashlib import sha256

import pytest

from stayledger.jobs.front_desk import documents
from tests.support import day, get_shuffle_partition_sizes, write_extract

pytestmark = pytest.mark.usefixtures("like_a_cluster")

GUEST_IDS = range(1, 2001)
COMPANY_BY_GUEST = {guest: guest // 10 for guest in GUEST_IDS if guest % 10 == 0}
# Use hashes as synthetic names so that shuffle compression cannot hide skew.
GUEST_NAMES = {guest: sha256(str(guest).encode()).hexdigest() for guest in GUEST_IDS}


@pytest.fixture
def private_guests(tmp_path):
    """Write an extract with one folio and printed card per guest; one guest in ten has a company."""
    return write_extract(
        tmp_path,
        partners=[
            {
                "partner_id": n,
                "name": GUEST_NAMES[n],
                "company_id": COMPANY_BY_GUEST.get(n),
            }
            for n in GUEST_IDS
        ],
        folios=[
            {
                "folio_id": n,
                "partner_id": n,
                "warehouse_id": n % 200,
                "date_order": day(1),
            }
            for n in GUEST_IDS
        ],
        desk_actions=[
            {"action_id": n, "kind": "print_card", "ts": day(1), "folio_id": n}
            for n in GUEST_IDS
        ],
    )


def assert_no_shuffle_skew(result_df):
    """Assert that every partition is under twice the largest mean partition size of any shuffle."""
    shuffles = get_shuffle_partition_sizes(result_df)
    assert max(map(max, shuffles)) < 2 * max(
        sum(sizes) / len(sizes) for sizes in shuffles
    )


def test_printing_cards_avoids_skew_on_null_company_id(spark, private_guests):
    cards_df = documents.print_registration_cards(spark, private_guests)
    actual = sorted(
        (card.folio_id, card.guest_name, card.company) for card in cards_df.collect()
    )
    assert actual == [
        (n, GUEST_NAMES[n], GUEST_NAMES.get(COMPANY_BY_GUEST.get(n))) for n in GUEST_IDS
    ]
    assert_no_shuffle_skew(cards_df)


def test_rendering_cards_avoids_skew_on_null_company_id(spark, private_guests):
    pages_df = documents.render_registration_cards(spark, private_guests)
    actual = sorted((page.folio_id, page.html) for page in pages_df.collect())
    assert [folio_id for folio_id, _ in actual] == list(GUEST_IDS)
    for n, html in actual:
        assert f"<th>Guest</th><td>{GUEST_NAMES[n]}</td>" in html
        assert (
            f"<th>Firm</th><td>{GUEST_NAMES.get(COMPANY_BY_GUEST.get(n), '')}</td>"
            in html
        )
    assert_no_shuffle_skew(pages_df)
