"""Fleets in use and service gaps on small hand-worked trips, made up for the tests."""

from __future__ import annotations

import datetime as dt

from terminus.plans import service
from terminus.sources.schema import TRIPS


def trip(trip_id, company, departed, arrived, passengers, city=1):
    departed, arrived = (dt.datetime(2024, 12, *when) for when in (departed, arrived))
    return (trip_id, 1, company, city, 1, departed, arrived, passengers, arrived.date())


def test_most_vehicles_at_one_moment(spark):
    rows = [trip(1, 1, (1, 8), (1, 10), 5), trip(2, 1, (1, 9), (1, 11), 6), trip(2, 1, (1, 9), (1, 11), 6),
            trip(3, 1, (1, 10), (1, 12), 7),     # leaves as the first one arrives
            trip(4, 1, (1, 23), (2, 1), 8), trip(5, 1, (2, 0), (2, 2), 9),  # across midnight, as many once more
            trip(6, 1, (1, 9), (1, 9), 50), trip(7, 1, (1, 10), (1, 9), 50), trip(8, 9, (1, 9), (1, 10), 1),
            trip(9, 2, (1, 9), (1, 10), 0)]
    found = service.vehicles_on_the_road(
        spark.createDataFrame(rows, TRIPS), spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "company_id int, name string"),
        spark.createDataFrame([(1, "Bus")], "vehicle_class_id int, name string"))
    assert {tuple(r) for r in found.collect()} == {
        ("A", "Bus", 5, 2, dt.datetime(2024, 12, 1, 9), 11), ("B", "Bus", 1, 1, dt.datetime(2024, 12, 1, 9), 0)}


def test_longest_interruption_of_a_route(spark):
    on = lambda company, *days: [trip(100 * company + d, company, (d, 8), (d, 9), 1) for d in days]
    rows = on(1, 1, 4, 7, 10) + on(2, 2) + on(3, 10, 10) + on(4, 9, 10)
    found = {r.company_id: tuple(r)[3:] for r in service.route_service_gaps(spark.createDataFrame(rows, TRIPS)).collect()}
    day = lambda d: dt.date(2024, 12, d)
    assert found == {1: (day(1), day(10), 4, 2, day(2), 0), 2: (day(2), day(2), 1, 8, day(3), 8),
                     3: (day(10), day(10), 1, 0, None, 0), 4: (day(9), day(10), 2, 0, None, 0)}
    assert service.route_service_gaps(spark.createDataFrame([], TRIPS)).collect() == []
