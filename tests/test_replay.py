"""Compare the set-based replay with a reference implementation that applies actions sequentially."""

import random

import pytest

from stayledger.jobs.front_desk.documents import print_receipts
from stayledger.jobs.front_desk.replay import replay_front_desk
from stayledger.operators.replay import OPENED_FOLIO_BIT, REBUILT_TABLES
from stayledger.sources.schemas import TABLE_SCHEMAS
from stayledger.sources.snapshots import Draft, Snapshot
from stayledger.sources.tables import Tables
from tests import brute_force
from tests.support import (
    index_by_id,
    day,
    sort_rows,
    read_published_table,
    stored,
    collect_sorted_tuples,
    write_extract,
)


class ReferenceFrontDesk:
    def __init__(self, extract_dir):
        for name in TABLE_SCHEMAS:
            setattr(self, name, index_by_id(stored(extract_dir, name)))
        self.links = {
            (payment_id, invoice_id)
            for payment_id, payment in self.payments.items()
            for invoice_id in set(payment["invoice_ids"] or []) - {None}
        }
        self.blank_folio = dict.fromkeys(next(iter(self.folios.values())))
        for action in brute_force.sort_actions_by_time(
            list(self.desk_actions.values())
        ):
            folio = self.folios.get(action["folio_id"])
            if hasattr(self, action["kind"]):
                getattr(self, action["kind"])(action)
            elif folio and hasattr(self, f"folio_{action['kind']}"):
                getattr(self, f"folio_{action['kind']}")(action, folio)

    def of(self, table, folio):
        return [row for row in table.values() if row["folio_id"] == folio["folio_id"]]

    def rooms(self):
        return {key: row for key, row in self.products.items() if row["kind"] == "room"}

    def move(self, folio, checkout, now):
        threshold = self.hotels.get(folio["warehouse_id"], {}).get("additional_hours")
        folio.update(checkout_date=checkout, amount_untaxed=0, amount_tax=0)
        for line in self.of(self.folio_lines, folio):
            line["checkout_date"] = checkout
            if line["kind"] == "room":
                line["checkin_date"] = line["checkin_date"] or now
                line["qty"] = brute_force.nights(
                    line["checkin_date"], checkout, threshold
                )
            net, tax = brute_force.line_amounts(line)
            folio["amount_untaxed"] += net
            folio["amount_tax"] += tax

    def open_folio(self, action, **values):
        folio_id = action["action_id"] ^ OPENED_FOLIO_BIT
        defaults = {
            "state": "draft",
            "invoice_status": "no",
            "amount_untaxed": 0,
            "amount_tax": 0,
        }
        defaults |= {"folio_id": folio_id, "date_order": action["ts"]}
        self.folios.setdefault(folio_id, self.blank_folio | defaults | values)

    def folio_set_state(self, action, folio):
        if action["new_value"] in ("sent", "sale", "done", "cancel"):
            folio["state"] = action["new_value"]

    def folio_print_card(self, action, folio):
        if folio["state"] == "draft":
            folio["state"] = "sent"

    def folio_edit_folio(self, action, folio):
        folio.update(brute_force.parse_edit(action["new_value"]) or {})

    def folio_create_invoice(self, action, folio):
        if action["invoice_id"] in self.invoices:
            folio["invoice_status"] = "invoiced"
            for payment in self.of(self.payments, folio):
                self.links.add((payment["payment_id"], action["invoice_id"]))

    def folio_add_day(self, action, folio):
        if folio["checkout_date"]:
            self.move(folio, folio["checkout_date"] + brute_force.DAY, action["ts"])

    def folio_checkout(self, action, folio):
        if not folio["checkout_date"]:
            return
        if folio["invoice_status"] != "invoiced":
            self.move(folio, action["ts"], action["ts"])
        folio["hotel_policy"] = "picking"
        rented_rooms = {
            (folio["warehouse_id"], self.products[line["product_id"]]["name"])
            for line in self.of(self.folio_lines, folio)
            if line["kind"] == "room" and line["product_id"] in self.products
        }
        for room in self.rooms().values():
            in_service = room["active"] and room["warehouse_id"] is not None
            if in_service and (room["warehouse_id"], room["name"]) in rented_rooms:
                room.update(status="dirty", color=7)

    def folio_duplicate(self, action, folio):
        copied_columns = (
            "partner_id",
            "warehouse_id",
            "currency",
            "checkin_date",
            "checkout_date",
            "notes",
        )
        self.open_folio(
            action,
            **{name: folio[name] for name in copied_columns},
            companion_ids=brute_force.distinct_companions(folio),
            copied_from=folio["folio_id"],
        )

    def folio_delete_folio(self, action, folio):
        if not self.of(self.payments, folio):
            del self.folios[folio["folio_id"]]
            for line in self.of(self.folio_lines, folio):
                del self.folio_lines[line["line_id"]]

    def new_folio(self, action):
        checkin, checkout = brute_force.default_dates(action)
        self.open_folio(
            action,
            warehouse_id=action["warehouse_id"],
            currency=self.hotels.get(action["warehouse_id"], {}).get("currency"),
            checkin_date=checkin,
            checkout_date=checkout,
            companion_ids=[],
        )

    def print_receipt(self, action):
        payment = self.payments.get(action["payment_id"])
        if payment and payment["state"] == "draft":
            payment["state"] = "posted"

    def set_vehicle(self, action):
        if invoice := self.invoices.get(action["invoice_id"]):
            vehicle = self.vehicles.get(action["vehicle_id"], {})
            invoice.update(
                vehicle_id=action["vehicle_id"], partner_id=vehicle.get("driver_id")
            )

    def delete_vehicle(self, action):
        if all(
            row["vehicle_id"] != action["vehicle_id"] for row in self.invoices.values()
        ):
            self.vehicles.pop(action["vehicle_id"], None)

    def toggle_room(self, action):
        if room := self.rooms().get(action["room_id"]):
            transitions = {
                "available": "occupied",
                "occupied": "available",
                "dirty": "available",
            }
            room["status"] = transitions.get(room["status"], room["status"])

    def room_status(self, action):
        room = self.rooms().get(action["room_id"])
        if room and action["new_value"] in ("available", "occupied", "dirty"):
            room["status"] = action["new_value"]


def assert_tables_match_reference(spark, target, reference):
    for name in REBUILT_TABLES:
        assert index_by_id(read_published_table(spark, target, name)) == getattr(
            reference, name
        ), name
    assert collect_sorted_tuples(
        read_published_table(spark, target, "payment_invoices")
    ) == sort_rows(reference.links)


def test_replay_matches_sequential_reference(spark, extract, tmp_path):
    result = replay_front_desk(spark, extract, tmp_path)
    assert_tables_match_reference(spark, tmp_path, ReferenceFrontDesk(extract))
    assert collect_sorted_tuples(
        replay_front_desk(spark, extract)
    ) == collect_sorted_tuples(result)


def test_actions_apply_to_new_folios_and_chained_copies(spark, awkward, tmp_path):
    rng = random.Random(3)
    tables = {name: stored(awkward, name) for name in TABLE_SCHEMAS}
    new_folio_ids = []
    for action in brute_force.sort_actions_by_time(tables["desk_actions"]):
        if new_folio_ids and rng.random() < 0.8:
            action["folio_id"] = rng.choice(new_folio_ids[-3:])
        if (
            action["kind"] == "duplicate"
            or action["kind"] == "new_folio"
            and rng.random() < 0.5
        ):
            new_folio_ids.append(action["action_id"] ^ OPENED_FOLIO_BIT)
    for name, count in [("payments", 30), ("folio_lines", 200), ("desk_actions", 200)]:
        for row in rng.sample(tables[name], count):
            row["folio_id"] = rng.choice(new_folio_ids)
    source = write_extract(tmp_path / "in", **tables)
    replay_front_desk(spark, source, tmp_path / "out")
    assert_tables_match_reference(spark, tmp_path / "out", ReferenceFrontDesk(source))


def test_published_folio_keeps_its_id_and_accepts_later_actions(spark, tmp_path):
    def replay_and_collect_folios(actions, **other_tables):
        action_rows = [
            action | {"action_id": n, "ts": day(day_number)}
            for n, day_number, action in actions
        ]
        source = write_extract(
            tmp_path / "in", desk_actions=action_rows, **other_tables
        )
        result = replay_front_desk(spark, source, tmp_path / "out").where(
            "record_type = 'folio'"
        )
        return collect_sorted_tuples(result, "record_id", "state", "copied_from")

    actions = [(5, 2, {"kind": "new_folio"})]
    ((folio_id, _, _),) = replay_and_collect_folios(actions)
    actions += [
        (6, 1, {"kind": "new_folio"}),
        (7, 3, {"kind": "set_state", "folio_id": folio_id, "new_value": "sale"}),
        (8, 4, {"kind": "delete_folio", "folio_id": folio_id}),
        (9, 5, {"kind": "duplicate", "folio_id": folio_id}),
        (10, 6, {"kind": "duplicate", "folio_id": folio_id + 4}),
        (11, 5, {"kind": "delete_folio", "folio_id": folio_id + 5}),
        (12, 7, {"kind": "print_card", "folio_id": folio_id + 5}),
    ]
    source_folios = [{"folio_id": folio_id + 1, "state": "done"}]
    assert replay_and_collect_folios(
        actions,
        payments=[{"payment_id": 1, "folio_id": folio_id}],
        folios=source_folios,
    ) == [
        (folio_id, "sale", None),
        (folio_id + 1, "done", None),
        (folio_id + 4, "draft", folio_id),
        (folio_id + 5, "sent", folio_id + 4),
    ]


def test_interrupted_replay_reuses_completed_tables(
    spark, awkward, tmp_path, monkeypatch
):
    original_replace = Draft.replace

    def fail_on_invoices(draft, name, rows):
        if name == "invoices":
            raise InterruptedError
        return original_replace(draft, name, rows)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Draft, "replace", fail_on_invoices)
        replay_front_desk(spark, awkward, tmp_path)
    completed_paths = list(tmp_path.glob("v*/folios-*"))
    assert len(completed_paths) == 1 and not Snapshot(spark, tmp_path).tables
    replay_front_desk(spark, awkward, tmp_path)
    replay_front_desk(spark, [awkward, tmp_path], tmp_path)

    assert Snapshot(spark, tmp_path).version == 1
    assert list(tmp_path.glob("v*/folios-*")) == completed_paths
    assert_tables_match_reference(spark, tmp_path, ReferenceFrontDesk(awkward))


def test_three_batches_with_late_rows_match_single_run(spark, awkward, tmp_path):
    incremental_tables = ("desk_actions", "payments", "folio_lines", "folios")
    for batch_number in (1, 2, 3):
        tables = {name: stored(awkward, name) for name in TABLE_SCHEMAS}
        for name in incremental_tables:
            tables[name] = [
                row for n, row in enumerate(tables[name]) if n % 3 < batch_number
            ]
        replay_front_desk(
            spark, write_extract(tmp_path / "in", **tables), tmp_path / "out"
        )
    assert_tables_match_reference(spark, tmp_path / "out", ReferenceFrontDesk(awkward))


def test_new_payment_blocks_folio_deletion_with_layered_sources(spark, tmp_path):
    folios = [{"folio_id": 1}, {"folio_id": 2}]
    print_receipts(
        spark, write_extract(tmp_path / "old", folios=folios), tmp_path / "printed"
    )
    actions = [
        {"action_id": 1, "kind": "delete_folio", "folio_id": 1},
        {"action_id": 2, "kind": "delete_folio", "folio_id": 2},
        {
            "action_id": 3,
            "kind": "edit_folio",
            "folio_id": 1,
            "new_value": '{"notes": "VIP"}',
        },
    ]
    new_extract = write_extract(
        tmp_path / "new",
        folios=folios,
        payments=[{"payment_id": 7, "folio_id": 1, "invoice_ids": [4]}],
        desk_actions=[action | {"ts": day(1)} for action in actions],
    )
    result = replay_front_desk(
        spark, [new_extract, tmp_path / "printed"], tmp_path / "out"
    )
    assert collect_sorted_tuples(
        result, "record_type", "record_id", "notes", "invoice_id"
    ) == [
        ("folio", 1, "VIP", None),
        ("link", 7, None, 4),
        ("payment", 7, None, None),
    ]
    assert collect_sorted_tuples(
        Tables(spark, [new_extract, tmp_path / "out"]).folios, "folio_id"
    ) == [(1,)]
    with pytest.raises(ValueError, match="other jobs have changed"):
        replay_front_desk(spark, new_extract, tmp_path / "printed")
