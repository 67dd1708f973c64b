"""A small synthetic test dataset with a high rate of edge cases.

Values are drawn from small pools to produce timestamp ties, gaps exactly at their thresholds and means exactly at the
drift threshold. Every non-key column is occasionally null. The data is skewed towards one leg, one device, one shipment
and one group of exact duplicates.
"""

import random
from datetime import date, timedelta

from tests.support import at
from thermoline.schemas import SCHEMAS

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'a "quoted", name',
    "two\nlines",
    "冷凍",
    "back\\slash",
]
_MALFORMED_FIELDS = [
    "",
    " 1",
    "1e3",
    "1.",
    "2024-02-30",
    "2024-03-10 24:00:00",
    "yes",
    'a"b',
    '"a"b',
    "a,b",
    '"a,""b"',
]
_SECONDS = [
    0,
    0,
    0,
    0,
    0,
    0.000001,
    5,
    50,
    60,
    60.9,
    61,
    100,
    300,
    300.000001,
    899.999999,
]
_OFFSETS = [0, 0, 0, 0, 0.5, -0.5, 0.01, 1.5, 3, -3, 3.01, 6, -7, 120]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        temp_ranges = {
            "P1": (2.0, 8.0),
            "P2": (2.5, 7.5),
            "P3": (None, 8.0),
            "P4": (6.0, 4.0),
            "UNKNOWN": (1.0, 9.0),
        }
        products = [
            {
                "product_id": product_id,
                "product_name": name,
                "safe_temp_min_c": min_temp,
                "safe_temp_max_c": max_temp,
            }
            for (product_id, (min_temp, max_temp)), name in zip(
                temp_ranges.items(), EDGE_CASE_STRINGS[1:]
            )
        ]
        shipments = [self.shipment(i) for i in range(40)]
        legs = [self.leg(i) for i in range(90)]
        tables = {
            "products": products,
            "carriers": [self.carrier(i) for i in range(5)],
            "routes": [self.route(i) for i in range(10)],
            "shipments": shipments,
            "shipment_legs": legs,
            "sensor_readings": self.with_copies([self.reading(i) for i in range(1200)]),
            "shipment_events": self.with_copies([self.event(i) for i in range(240)]),
            "carrier_readings": self.with_copies([self.message(i) for i in range(200)]),
            "shipment_values": [
                self.record("shipment_values", f"S{i}", i * 1000) for i in range(5, 45)
            ],
        }
        return tables | {"landing_lines": self.landing_lines(tables)}

    def record(self, table: str, key, *values) -> dict:
        values_with_nulls = (
            None if self.random.random() < 0.04 else value for value in values
        )
        return dict(zip(SCHEMAS[table].names, (key, *values_with_nulls), strict=True))

    def skewed(self, num_keys: int) -> int:
        return 0 if self.random.random() < 1 / 3 else self.random.randrange(num_keys)

    def moment(self):
        return at(
            15 * self.random.randrange(10) + self.pick([0, 0, 0, 1275]),
            self.pick(_SECONDS),
        )

    def arrival(self, event_time):
        return event_time + timedelta(
            minutes=self.pick([-20, -0.001, 0, 1, 1, 45, 40 * 1440, 60 * 1440])
        )

    def with_copies(self, records: list[dict]) -> list[dict]:
        records = (
            records
            + self.random.choices(records, k=len(records) // 8)
            + [records[0]] * (len(records) // 3)
        )
        self.random.shuffle(records)
        return records

    def carrier(self, index: int) -> dict:
        fuel = "Diesel" if index == 4 else self.pick(["diesel", "electric"])
        return self.record(
            "carriers",
            f"C{index}",
            self.pick(EDGE_CASE_STRINGS),
            fuel,
            self.pick([0.5, 0.5, 0.9, 0.015]),
        )

    def route(self, index: int) -> dict:
        mode = "truck " if index == 9 else self.pick(["truck", "sea"])
        return self.record(
            "routes",
            f"R{index}",
            self.pick("ABCD"),
            self.pick("ABCD"),
            mode,
            self.pick([100.0, 180.0]),
        )

    def shipment(self, index: int) -> dict:
        product_id = self.pick(
            ["P1"] * 6 + ["P2", "P2", "P3", "P4", "p1", "", "UNKNOWN", None]
        )
        ship_date = date(2024, 3, 10) + timedelta(
            days=self.pick([-11, -1, 0, 0, 1, 25])
        )
        route_id = f"R{self.skewed(11)}"
        carrier_id = f"C{self.skewed(6)}"
        return self.record(
            "shipments",
            f"S{index}",
            "P1" if index == 0 else product_id,
            route_id,
            carrier_id,
            ship_date,
        )

    def leg(self, index: int) -> dict:
        start = at(self.pick([0, 30, 60, 90]))
        end = start + timedelta(minutes=self.pick([-30, 0, 30, 60, 149.99, 1500]))
        km = self.pick([0.0, 50.5, 100.0])
        flags = (self.pick([True, False]), self.pick([True, False]))
        shipment_id = f"S{self.skewed(43)}"
        sequence = self.pick([1, 2, 3])
        device_id = f"D{self.skewed(20)}"
        return self.record(
            "shipment_legs",
            f"L{index}",
            shipment_id,
            sequence,
            device_id,
            km,
            start,
            end,
            *flags,
        )

    def reading(self, index: int) -> dict:
        leg = self.skewed(100) % 93
        device = self.pick([leg % 30] * 6 + [0 if leg % 2 == 0 else leg % 30, leg % 7])
        temp_c = (
            5
            + self.pick(_OFFSETS[: 14 if device % 6 == 5 else 13])
            + (3 if device % 4 == 3 else 0)
        )
        unit = self.pick(["C"] * 8 + ["F"] * 3 + ["f"])
        value = round(temp_c * 1.8 + 32, 2) if unit == "F" else float(temp_c)
        event_time = self.moment()
        leg_id = f"L{leg}" if leg % 11 != 10 else ""
        key = f"{self.pick('Rré')}{index}"
        return self.record(
            "sensor_readings",
            key,
            leg_id,
            f"D{device}",
            event_time,
            self.arrival(event_time),
            value,
            unit,
        )

    def event(self, index: int) -> dict:
        event_type = self.pick(
            ["picked_up", "arrived_checkpoint", "delivered", "delivered", "Delivered"]
        )
        event_time = self.moment()
        shipment_id = f"S{self.skewed(43)}"
        leg_id = f"L{self.skewed(93)}"
        return self.record(
            "shipment_events",
            f"E{index}",
            shipment_id,
            leg_id,
            event_type,
            event_time,
            self.arrival(event_time),
        )

    def message(self, index: int) -> dict:
        scale, temp_tenths = self.pick(
            [("celsius", 50), (" Kelvin ", 2782), ("FAHRENHEIT", 410), ("raw", 7)]
        )
        epoch_ms = (self.moment() - at().replace(1970, 1, 1, 0, 0)) // timedelta(
            milliseconds=1
        )
        consignment = self.pick(["S{}", " s{} "]).format(self.skewed(43))
        epoch_ms = self.pick([epoch_ms] * 9 + [-1, 2**62])
        temp_tenths += self.pick([0, 15, -15])
        return self.record(
            "carrier_readings",
            index,
            consignment,
            self.pick([1, 2]),
            "G1",
            epoch_ms,
            temp_tenths,
            scale,
            at(),
        )

    def landing_lines(self, tables: dict[str, list[dict]]) -> list[dict]:
        factories = {
            "shipments": self.shipment,
            "shipment_legs": self.leg,
            "sensor_readings": self.reading,
            "shipment_events": self.event,
        }
        lines = [("pallets", 1, "a,b")]
        for table, factory in factories.items():
            records = self.random.choices(tables[table], k=10) + [
                factory(self.skewed(300)) for _ in range(60)
            ]
            header = ",".join(SCHEMAS[table].names)
            csv_lines = [
                header,
                *map(self.line, records),
                header,
                "",
                None,
                '"' + 'x""' * 5000,
            ]
            lines += [
                (table, line_no, text)
                for line_no, text in enumerate(csv_lines, start=1)
            ]
        return [
            dict(
                zip(
                    SCHEMAS["landing_lines"].names,
                    (line_id, table, f"day/{table}.csv", line_no, text),
                )
            )
            for line_id, (table, line_no, text) in enumerate(lines)
        ]

    def line(self, record: dict) -> str:
        fields = ["" if value is None else str(value) for value in record.values()]
        if self.random.random() < 0.3:
            fields = [f'"{field}"' for field in fields]
        if self.random.random() < 0.35:
            fields[self.random.randrange(len(fields))] = self.pick(_MALFORMED_FIELDS)
        return ",".join(fields)
