"""Edge-case input tables for the jobs, sampled from small domains to force collisions and ties.

All people, addresses and corrupted strings here are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

SOURCE_TABLES = (
    "staff_source",
    "staff_retyped",
    "staff_feed",
    "access_source",
    "timecard_source",
    "roster_snapshots",
    "roster_export",
    "sync_runs",
)
REPLICA_TABLES = (
    "staff_replica",
    "access_replica",
    "timecard_replica",
    "roster_replica",
)

# This timestamp falls in a daylight saving time gap in the test session's time zone.
BASE_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
SNAPSHOT_DATES = [date(2025, 3, day) for day in (1, 2, 4, 5, 6, 7)]

SPELLING_VARIANTS = [
    "Ops",
    "ops ",
    " Ops",
    "Öps",
    "O\N{COMBINING DIAERESIS}ps",
    "𝒪ps",
    "ｏps",
]
TEXT_VALUES = [None, "", *SPELLING_VARIANTS, "x" * 100 + " ", "y" * 101]
JSON_PROFILES = [
    None,
    '{"a":1,"b":[1,2]}',
    '{ "b": [1, 2.0], "\\u0061": 1e0 }',
    '{"a":0,"a":1,"b":[1,2]}',
    '{"a":true,"b":[1,2]}',
    '{"a":1,"b":[2,1]}',
    '{"a":1,"b":[1,2]} x',
    '{"a":1',
    "[1]",
]

COLUMNS_BY_TYPE = {
    pa.int64(): "staff_id manager_id change_seq row_id line_no run_id source_rows",
    pa.int32(): "grade max_deletes_allowed rc updates inserts deletes",
    pa.float64(): "fte",
    pa.bool_(): "is_active",
    pa.binary(): "row_version",
    pa.decimal128(12, 2): "salary",
    pa.decimal128(5, 2): "hours_worked",
    pa.date32(): "hired_on work_date snapshot_date started_on",
    pa.timestamp("us"): (
        "modified_at changed_at published_at clock_in arrived_at started_at finished_at"
    ),
}
TYPE_BY_COLUMN = {
    name: data_type
    for data_type, names in COLUMNS_BY_TYPE.items()
    for name in names.split()
}

STAFF_VALUES = {
    "last_name": ["Oak", "OAK", "Elm", "Ясень"],
    "first_name": ["Ann", "Ann ", "Bo"],
    "email": [None, "", "a@example.org"],
    "department": TEXT_VALUES,
    "hired_on": [None, date(1996, 5, 1), date(2020, 2, 29), date(2031, 1, 1)],
    "is_active": [None, True, False],
    "manager_id": [None, 9999, *range(-20, 70)],
    "salary": [None, Decimal("10.00"), Decimal("10.01"), Decimal("10.02")],
    "fte": [None, 0.0, -0.0, float("nan"), float("inf"), 0.5, 0.5000005],
    "modified_at": [
        None,
        *(BASE_TIMESTAMP + timedelta(seconds=offset) for offset in (0, 1, -0.000001)),
    ],
    "profile": JSON_PROFILES,
}
RETYPED_VALUES = {
    "salary": [
        None,
        *map(Decimal, ["10.005", "-10.005", "9999999999.9949", "9999999999.995"]),
    ],
    "is_active": [None, 0, 1, -1, 256],
    "fte": [*[None, " .5", "5.0E-01", "-0"] * 6, "", "NaN", "1d", "1e999", "0,8"],
    "hired_on": [*[None, "2020-02-29 "] * 8, "2019", "2023-02-29", "2021-03-04 tbc"],
    "modified_at": [*[None, "2025-03-09 02:30:00.4"] * 6, "now", "2025-02-30 08:00:00"],
}
RETYPED_COLUMN_TYPES = dict.fromkeys(RETYPED_VALUES, pa.string()) | {
    "salary": pa.decimal128(19, 4),
    "is_active": pa.int32(),
}
BOOKING_VALUES = {
    "staff_id": [None, 1, 1, 1, 2, 3, 500],
    "work_date": [None, date(2025, 1, 31), date(2025, 2, 1), date(2025, 3, 9)],
    "clock_in": [None, BASE_TIMESTAMP, BASE_TIMESTAMP + timedelta(microseconds=1)],
    "hours_worked": [None, Decimal("8.00"), Decimal("-8.00")],
    "project_code": [None, "a", "A", "a "],
    "remark": [None, None, "a", "", "two\nlines 🙂", "ｚ"],
}
ROSTER_NAME_VALUES = {
    "first_name": ["Ann", "ANN", "Bo ", "Bo", "", *"CDEFGHIJ"],
    "last_name": ["Oak", "Öak", "öak", "Elm"],
}
ROSTER_VALUES = {
    "department": [None, "Ops", "OPS ", "Law"],
    "grade": [None, 1, 2],
    "started_on": [None, date(2020, 1, 1)],
}
LINE_FIELD_VALUES = [
    [*ROSTER_NAME_VALUES["first_name"], "n" * 101, '"Ann'],
    ROSTER_NAME_VALUES["last_name"],
    ["Ops"] * 6 + ["", "O|ps", "🙂" * 100, "🙂" * 101, "cut\roff"],
    ["1"] * 12 + ["", "001", "-1", " 1", "1234567890", "١"],
    ["2020-01-01"] * 12
    + ["", "0001-01-01", "0000-01-01", "2023-02-29", "2020-1-1", "1582-10-10"],
]


def write(output_dir, without_rows=(), seed=7):
    """Write all tables to ``output_dir``, leaving those named in ``without_rows`` empty."""
    for name, rows in _Draws(seed).tables().items():
        types = (
            TYPE_BY_COLUMN | RETYPED_COLUMN_TYPES
            if name == "staff_retyped"
            else TYPE_BY_COLUMN
        )
        schema = pa.schema(
            [(column, types.get(column, pa.string())) for column in rows[0]]
        )
        output_rows = [] if name in without_rows else rows
        pq.write_table(
            pa.Table.from_pylist(output_rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _Draws(random.Random):
    def row(self, domains):
        return {name: self.choice(values) for name, values in domains.items()}

    def edited(self, row, domains, probability):
        return row | {
            k: v for k, v in self.row(domains).items() if self.random() < probability
        }

    def with_repeats(self, rows):
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(with_duplicates, len(with_duplicates))

    def tables(self):
        return (
            self.staff()
            | self.access()
            | self.timecards()
            | self.roster()
            | self.logs()
        )

    def staff(self):
        source, replica = [], []
        modified_at_domain = {
            "modified_at": [
                *STAFF_VALUES["modified_at"],
                BASE_TIMESTAMP + timedelta(days=1),
            ]
        }
        for staff_id in [*range(-20, 70), -(2**62), 2**62 + 1]:
            row, random_value = {"staff_id": staff_id} | self.row(
                STAFF_VALUES
            ), self.random()
            if random_value > 0.25:
                source_row = self.edited(
                    self.edited(row, STAFF_VALUES, 0.12), modified_at_domain, 0.3
                )
                source.append(
                    dict(sorted(source_row.items())) | {"row_version": b"\x01"}
                )
            if random_value < 0.7:
                replica_only_domains = {
                    "badge_code": [None, "B1"],
                    "review_state": ["checked", "new"],
                }
                replica.append(row | self.row(replica_only_domains))
        retyped_generator = _Draws(0)
        retyped = [
            {name: row[name] for name in ("staff_id", *STAFF_VALUES)}
            | retyped_generator.row(RETYPED_VALUES)
            for row in source
        ]
        return {
            "staff_source": source,
            "staff_replica": replica,
            "staff_retyped": retyped,
        }

    def access(self):
        pairs = [
            (i, code)
            for i in (None, -1, 1, 2, 3, 777)
            for code in (None, *"aAｚ🙂", "a ")
        ]
        non_null_pairs = [pair for pair in pairs if None not in pair]
        source = self.choices(pairs, k=40)
        replica = self.sample(non_null_pairs, 14)
        pairs_by_table = {"access_source": source, "access_replica": replica}
        return {
            name: [
                {"staff_id": staff_id, "group_code": code} for staff_id, code in rows
            ]
            for name, rows in pairs_by_table.items()
        }

    def timecards(self):
        bookings = [self.row(BOOKING_VALUES) for _ in range(110)] + [
            dict.fromkeys(BOOKING_VALUES)
        ]
        replica = self.with_repeats(bookings[20:]) + [bookings[50]] * 50
        source = [self.edited(row, BOOKING_VALUES, 0.12) for row in bookings[:95]] + [
            bookings[50]
        ] * 20
        extra_domains = {"terminal": [None, "t1"], "row_id": [None, 3]}
        row_ids = self.sample(range(-10, 400), len(replica))
        return {
            "timecard_source": [
                row | self.row(extra_domains) for row in self.with_repeats(source)
            ],
            "timecard_replica": [
                {"row_id": row_id} | row | self.row({"pay_batch": [None, "p1"]})
                for row_id, row in zip(row_ids, replica, strict=True)
            ],
        }

    def roster(self):
        names = [
            (a, b)
            for a in ROSTER_NAME_VALUES["first_name"]
            for b in ROSTER_NAME_VALUES["last_name"]
        ]
        people = [
            {"first_name": first, "last_name": last} | self.row(ROSTER_VALUES)
            for first, last in self.sample(names, 36)
        ]
        replica = [self.edited(row, ROSTER_VALUES, 0.25) for row in people[:30]]
        null_name_domains = {"first_name": [None], "last_name": [None]}
        snapshots = []
        for snapshot_date in SNAPSHOT_DATES:
            people = [self.edited(row, ROSTER_VALUES, 0.06) for row in people]
            sampled_rows = self.sample(
                people, 15 if snapshot_date == SNAPSHOT_DATES[2] else 33
            )
            dirty_rows = [
                self.edited(row, ROSTER_VALUES | null_name_domains, 0.25)
                for row in sampled_rows[:9] * 2
            ]
            extract = sampled_rows + self.sample(dirty_rows, 8)
            snapshots += [{"snapshot_date": snapshot_date} | row for row in extract]
        arrival_order = [
            *SNAPSHOT_DATES[:3],
            date(2025, 3, 3),
            SNAPSHOT_DATES[4],
            SNAPSHOT_DATES[3],
            SNAPSHOT_DATES[5],
        ]
        lines = ["|".join(map(self.choice, LINE_FIELD_VALUES)) for _ in range(50)]
        lines += [
            "",
            "Ann",
            "C|Elm",
            "first_name|last_name|department|grade|started_on",
        ]
        return {
            "roster_replica": replica,
            "roster_intl_source": extract,
            "roster_intl_replica": replica,
            "roster_snapshots": snapshots,
            "roster_deliveries": [
                {
                    "snapshot_date": snapshot_date,
                    "arrived_at": BASE_TIMESTAMP + timedelta(hours=index),
                }
                for index, snapshot_date in enumerate(arrival_order)
            ],
            "roster_export": [
                {
                    "line_no": line_no,
                    "file_name": f"part {line_no % 2}.txt",
                    "raw_line": line,
                }
                for line_no, line in enumerate(self.with_repeats(lines))
            ],
        }

    def logs(self):
        value_columns = [
            "first_name",
            "last_name",
            "department",
            "email",
            "salary",
            "is_active",
        ]
        feed = []
        for change_seq in self.sample(range(-50, 500), 90):
            changed_at = BASE_TIMESTAMP + timedelta(minutes=self.randrange(-200, 200))
            delay = timedelta(minutes=10, microseconds=self.choice([-1, 0, 1]))
            message = {
                "change_seq": change_seq,
                "staff_id": self.choice([5, self.randrange(-25, 25)]),
                "op": self.choice(["insert", "update", "delete", "DELETE"]),
                "changed_at": changed_at,
                "published_at": changed_at + delay,
            }
            feed.append(
                message | self.row({name: STAFF_VALUES[name] for name in value_columns})
            )
        runs = [self.run(run_id) for run_id in range(260)]
        return {
            "staff_feed": self.with_repeats(feed),
            "sync_runs": self.with_repeats(runs),
        }

    def run(self, run_id):
        started_at = BASE_TIMESTAMP + timedelta(
            days=self.choice([-12, 0]), minutes=self.randrange(40)
        )
        finish_times = [
            None,
            *(started_at + timedelta(minutes=minutes) for minutes in (-1, 0, 1, 2, 9)),
        ]
        row_counts = [None, 0, 1, 2, 3, 7, 40, 2**31 - 1]
        domains = {
            "from_db": ["live"],
            "from_schema": ["s"],
            "from_table": ["t"],
            "to_db": ["copy", "copy", "copy", "Copy"],
            "to_schema": ["s"],
            "to_table": ["t", "t", "t", "t ", f"rare{run_id % 5}"],
            "sync_mode": ["keyed", "keyed", "keyed", "keyless"],
            "max_deletes_allowed": [None, 5],
            "started_at": [started_at],
            "finished_at": finish_times,
            "source_rows": [None, 0, 100],
            "rc": [0] * 9 + [None, -1, -2, -3, -4, 7],
            "msg": [None, "done"],
            "updates": row_counts,
            "inserts": row_counts,
            "deletes": row_counts,
        }
        return {"run_id": run_id} | self.row(domains)
