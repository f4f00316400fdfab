"""Resolve double bookings by reassigning guests to a free room of the same type.

Rooms are assigned first come, first served within a *pool*: the active rooms of one category in
one hotel. Pools are independent and are processed in parallel. Within a pool, each assignment
depends on all earlier ones. Column expressions cannot express this, so it runs in an Arrow UDF.
"""

from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, when

from stayledger.functions.columns import (
    first_matching_condition,
    is_true,
    coalesce_zero,
)
from stayledger.operators.availability import BOOKING_PERIOD, active_bookings
from stayledger.operators.rooms import select_rooms
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import apply_updates, union_all
from stayledger.plans.ordered import (
    Ordered,
    max_before,
    get_hot_key_threshold,
    last_non_null,
    row_position,
    with_window_measures,
)

POOL_KEYS = ["warehouse_id", "category"]
BATCH_KEYS = [*POOL_KEYS, "lot"]
QUEUE_ORDER = ["check_in", "booking_id"]

# Maximum number of bookings from one pool that a task holds in memory at a time.
BOOKINGS_PER_WAVE = 500_000


def assign_rooms(
    bookings: DataFrame, products: DataFrame, bookings_per_wave: int = BOOKINGS_PER_WAVE
) -> DataFrame:
    """Assign each valid booking its own room if free, else the lowest free room id, else null."""
    hotel_rooms = select_rooms(products).where(col("warehouse_id").isNotNull())
    rooms = hotel_rooms.withColumn("lot", lit(0).cast("long"))
    stays = lookup(
        active_bookings(bookings)
        .where(BOOKING_PERIOD.is_sound())
        .select("booking_id", "room_id", *BOOKING_PERIOD),
        rooms.select("room_id", *BATCH_KEYS),
        "room_id",
        "inner",
    )
    empty_rooms = rooms.where("active").select(
        *BATCH_KEYS, "room_id", lit(None).cast("timestamp_ntz").alias("held_until")
    )
    is_large = col("count") > _batch_size(stays, bookings_per_wave)
    large_pools = checkpointed(stays.groupBy(*POOL_KEYS).count().where(is_large))
    if large_pools.isEmpty():
        assignments = _assign_stays_to_rooms(stays, empty_rooms)
    else:
        large_pool_stays = lookup(stays, large_pools, POOL_KEYS, "left_semi")
        assignments = union_all(
            _assign_stays_to_rooms(
                lookup(stays, large_pools, POOL_KEYS, "left_anti"), empty_rooms
            ),
            _assign_large_pools(large_pool_stays, empty_rooms, bookings_per_wave),
        )
    assigned_room = col("assigned_room_id")
    outcome = first_matching_condition(
        {
            "unseated": assigned_room.isNull(),
            "kept": assigned_room == col("room_id"),
            "moved": lit(True),
        }
    )
    return assignments.select("booking_id", assigned_room, outcome.alias("outcome"))


def _assign_large_pools(
    stays: DataFrame, rooms: DataFrame, bookings_per_wave: int
) -> DataFrame:
    """Assign rooms in pools too large for one task by splitting them into independent batches.

    Bookings with the same check-in time can fill at most the pool's room count. The excess, which
    is most of an overbooked pool, is rejected up front. The rest is split into batches (``lot``)
    at points where all earlier guests have checked out, so each batch starts with empty rooms. A
    batch that is still too large for one task is processed in sequential chunks (``wave``), with
    room occupancy carried over from one to the next.
    """
    capacity = rooms.groupBy(*POOL_KEYS).agg(count("*").alias("rooms"))
    ranked_arrivals = with_window_measures(
        stays, [*POOL_KEYS, "check_in"], ["booking_id"], place=row_position()
    )
    ranked_arrivals = checkpointed(lookup(ranked_arrivals, capacity, POOL_KEYS))
    within_capacity = col("place") <= coalesce_zero("rooms")
    all_checked_out = ~is_true(col("held_until") >= col("check_in"))
    batch_size = _batch_size(stays, bookings_per_wave)
    queue = checkpointed(
        Ordered.of(
            ranked_arrivals.where(within_capacity).select(stays.columns),
            POOL_KEYS,
            QUEUE_ORDER,
        )
        .scan(place=row_position(), held_until=max_before("check_out"))
        .scan(fresh_start=last_non_null(when(all_checked_out, col("place") - 1)))
        .rows.withColumn("lot", floor(col("fresh_start") / batch_size))
        .withColumn(
            "wave", expr(f"(place - 1 - lot * {batch_size}) div {bookings_per_wave}")
        )
    )
    batches = queue.select(BATCH_KEYS).distinct()
    rooms = lookup(rooms.drop("lot"), batches, POOL_KEYS, "inner")
    results = [ranked_arrivals.where(~within_capacity).select(stays.columns)]
    for wave in range(queue.agg(coalesce_zero(F.max("wave") + 1)).first()[0]):
        if wave:
            occupancy = (
                results[-1]
                .groupBy("lot", col("assigned_room_id").alias("room_id"))
                .agg(F.max("check_out").alias("held_until"))
            )
            rooms = checkpointed(apply_updates(rooms, occupancy, ["lot", "room_id"]))
        wave_stays = queue.where(col("wave") == wave).select(stays.columns)
        results.append(checkpointed(_assign_stays_to_rooms(wave_stays, rooms)))
    return union_all(*results)


def _batch_size(stays: DataFrame, bookings_per_wave: int) -> int:
    """Return the target batch size, with headroom so an oversized batch can still fit one wave."""
    return max(1, min(get_hot_key_threshold(stays), bookings_per_wave // 2))


def _assign_stays_to_rooms(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add ``assigned_room_id`` to stays, treating each room as occupied through ``held_until``."""
    sort_keys = [(column, "ascending") for column in QUEUE_ORDER]

    def iter_int_rows(table: pa.Table, *columns: str) -> zip:
        return zip(*(table[column].cast(pa.int64()).to_pylist() for column in columns))

    def assign_pool(queue: pa.Table, pool: pa.Table) -> pa.Table:
        queue = queue.sort_by(sort_keys)
        occupancy = list(iter_int_rows(pool, "held_until", "room_id"))
        occupied_heap = [entry for entry in occupancy if entry[0] is not None]
        heapify(occupied_heap)
        free_rooms = {
            room_id for held_until, room_id in occupancy if held_until is None
        }
        free_heap = sorted(free_rooms)
        assigned_ids = []
        for room_id, check_in, check_out in iter_int_rows(
            queue, "room_id", "check_in", "check_out"
        ):
            while occupied_heap and occupied_heap[0][0] < check_in:
                vacated_id = heappop(occupied_heap)[1]
                free_rooms.add(vacated_id)
                heappush(free_heap, vacated_id)
            if not free_rooms:
                assigned_ids.append(None)
                continue
            while room_id not in free_rooms:
                room_id = heappop(free_heap)
            free_rooms.remove(room_id)
            heappush(occupied_heap, (check_out, room_id))
            assigned_ids.append(room_id)
        return queue.append_column(
            "assigned_room_id", pa.array(assigned_ids, pa.int64())
        )

    schema = stays.withColumn("assigned_room_id", lit(None).cast("long")).schema
    # Both sides derive from the products table, so re-alias one to avoid ambiguous columns.
    pools = rooms.toDF(*rooms.columns).groupBy(*BATCH_KEYS)
    return stays.groupBy(*BATCH_KEYS).cogroup(pools).applyInArrow(assign_pool, schema)
