"""Small input tables with data quality issues. All people, IDs and corrupted text are synthetic.

Values have low cardinality, so ties, duplicates and conflicts are frequent. Each key column is
skewed, with one hot key in about a third of the rows. Any value may be null, and batches arrive
out of order.
"""

import random
import re
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coverbook.cleaning.layout import DATE, FIELDS, ID, NAME_HEADERS, TEXT
from coverbook.sources.feeds import SCHEMAS

HEADER = ",".join(NAME_HEADERS.get(name, name) for name in FIELDS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "decimal": pa.decimal128(18, 2),
}
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "N/A",
    " NA",
    "null",
    "é",
    "é",
    "straße",
    "😀",
    '"',
    'a,"b"',
    "c\\",
]
_INVALID_DATES = [
    "",
    "unknown",
    "2012",
    "2012-02-30",
    "9999-12-31",
    "2012-1-2",
    "2012-03-04 24:00:00",
]
_REGIONS = ["East", "East", "West", " east", "WEST ", "North", "Offshore"]
_TYPES = ["Auto", "Auto", "Home", "auto ", "Life", "Drone"]
_TERMS = ["Monthly", "Quarterly", "Quarterly", "Half-Yearly", "Yearly", "monthly"]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table with its declared schema, filling missing fields with null."""
    columns = re.findall(r"([a-z_]+) ([a-z]+)", SCHEMAS[name])
    return pa.Table.from_pylist(
        rows, pa.schema([(col, _ARROW_TYPES[dtype]) for col, dtype in columns])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class MessyDataGenerator(random.Random):
    """Seeded row generator for all input tables."""

    def tables(self) -> dict[str, list[dict]]:
        return {
            "customer_feed": self._feed(500, "customer_id", self._customer),
            "address_feed": self._feed(300, "address_id", self._address),
            "policy_feed": self._feed(600, "policy_id", self._policy),
            "txn_feed": self._feed(2_500, "txn_id", self._transaction),
            "drop_lines": self._drop_lines(),
            "region_list": [
                {"region_code": "EAST", "region_name": "East", "country": "Velmora"},
                {"region_code": "WEST"},
                {"region_code": "SOUTH", "region_name": "South"},
            ],
            "policy_type_list": [
                {"policy_type_code": code} for code in ("LIFE", "AUTO", "HOME")
            ],
        }

    def _feed(self, num_rows: int, key_col: str, make_row) -> list[dict]:
        rows, rows_by_key = [], {}
        for index in range(num_rows):
            row = {name: self._spoiled(value) for name, value in make_row().items()}
            row["batch_date"] = date(2010, 1, 1) + timedelta(
                25 * (index * 73 // num_rows)
            )
            if self.random() < 0.2:
                row["batch_date"] = self._day()
            if (
                prior_versions := rows_by_key.get(row[key_col])
            ) and self.random() < 0.6:
                changed_cols = self.sample(sorted(row), self.choice([0, 1, 2]))
                changed_cols += ["batch_date"] * self.choice([0, 1, 1])
                row = self.choice(prior_versions[-2:]) | {
                    name: row[name] for name in changed_cols
                }
            rows_by_key.setdefault(row[key_col], []).append(row)
            file = self.choice(
                ["f_US_East_day7.csv", "f_US_w_day0012.csv", "f_US__day1.csv", "f"]
            )
            rows.append(row | {"row_id": 3 * index - 5, "source_file": file})
        return self.sample(rows, num_rows)

    def _spoiled(self, value):
        if self.random() < 0.04:
            return None
        if isinstance(value, str) and self.random() < 0.04:
            return self.choice(
                [*_EDGE_CASE_STRINGS, "two\nlines", "two\r\nlines", "tab\t"]
            )
        return value

    def _key(self, cardinality: int) -> int:
        return 7 if self.random() < 1 / 3 else self.randrange(cardinality)

    def _day(self) -> date:
        month_start = date(self.randint(2010, 2014), self.randint(1, 12), 1)
        return month_start - timedelta(self.choice([0, 0, 1, 1, 2]))

    def _spelled(self, day: date) -> str:
        if self.random() < 0.05:
            return self.choice(_INVALID_DATES)
        iso_variants = [f"{day}", f" {day} ", f"{day} 23:59:59"]
        return self.choice(
            [*iso_variants, f"{day.month}/{day.day}/{day.year}", f"{day:%d-%m-%Y}"]
        )

    def _amount(self) -> Decimal:
        return Decimal(
            self.choice(["0", "10.50", "10.50", "10.50", "21", "99999999999999.99"])
        )

    def _place(self) -> dict:
        return {
            "country": "United States",
            "region_name": self.choice(_REGIONS),
            "state_province": self.choice(["A", "AB"]),
            "city": self.choice(["BC", "C"]),
            "postal_code": self.choice(["00123", "123"]),
        }

    def _address(self) -> dict:
        return {"address_id": f"A{self._key(90)}", **self._place()}

    def _customer(self) -> dict:
        customer_id = self._key(100)
        return {
            "customer_id": customer_id,
            "customer_name": self.choice(["Ms. Ada Vex", "Mr. Bo Vex"]),
            "first_name": self.choice(["Ada", "ada ", "Bo", "Éva", "éva"]),
            "last_name": f"Vex{self.randrange(30)}",
            "customer_segment": self.choice(["Family", "Corporate"]),
            "marital_status": self.choice(["Single", "Married", "single"]),
            "gender": "Other",
            "dob": self._spelled(date(self.choice([1900, 1980, 1980]), 2, 1)),
            "address_id": f"A{2 * customer_id - self.choice([0, 0, 1, 2, 7])}",
            **self._place(),
        }

    def _policy(self) -> dict:
        start_date = self.choice([self._day(), date(self.randint(2005, 2015), 1, 31)])
        end_date = date(start_date.year + self.choice([1, 1, 1, 2, 0]), 1, 30)
        return {
            "policy_id": f"P{self._key(250)}",
            "customer_id": self._key(110),
            "policy_name": self.choice(["Saver, Online", 'The "Gold"']),
            "policy_type_id": self.randrange(4),
            "policy_type": self.choice(_TYPES),
            "policy_type_desc": self.choice(["Short", "Long, " * 900]),
            "policy_term": self.choice(_TERMS),
            "policy_start_dt": self._spelled(start_date),
            "policy_end_dt": self._spelled(end_date),
            "policy_status": self.choice(
                ["Active"] * 4 + [" active", "Lapsed", "Cancelled"]
            ),
            "premium_amt": self._amount(),
        }

    def _transaction(self) -> dict:
        due_date = self._day()
        is_reversal = self.random() < 0.15
        paid_date = due_date + timedelta(self.choice([-3, 0, 1, 2, 30, 60, 61]))
        return {
            "txn_id": f"T{self._key(4_000)}",
            "customer_id": self._key(130),
            "policy_id": f"P{self._key(270)}",
            "policy_term": self.choice(_TERMS),
            "policy_start_dt": self._spelled(self._day()),
            "next_premium_dt": self._spelled(due_date),
            "actual_premium_paid_dt": self._spelled(paid_date),
            "premium_amt": self._amount(),
            "premium_amt_paid_tilldate": self._amount(),
            "total_policy_amt": self._amount(),
            "region_name": self.choice(_REGIONS),
            "installment_number": self.choice([-1, 0, 1, 1, 2, 3, 62, 63]),
            "transaction_amt": -self._amount() if is_reversal else self._amount(),
            "late_fee": self._amount(),
            "payment_status": self.choice(["Settled"] * 6 + ["Failed", "settled"]),
            "payment_method": self.choice(["Card", "Cash", "card"]),
            "is_reversal": is_reversal,
        }

    def _drop_lines(self) -> list[dict]:
        headers = {
            "a_US_East_day0.csv": HEADER,
            "b_US_West_day10.csv": ",".join(
                f'" {name.upper()}"' for name in HEADER.split(",")
            ),
            "c_US_West_day2.csv": HEADER.replace("dob", '"Birth, date"'),
            "d_US_West_day999999999.csv": HEADER.lower(),
            "_odd name+50%é/#[1].txt": HEADER,
            "short_US_East_day1.csv": HEADER.removeprefix("customer_id,"),
            "long_US_East_day1.csv": f"{HEADER},",
            "names_US_East_day1.csv": HEADER.replace("Last Name", "Surname"),
            "cut_US_East_day1.csv": f'"{HEADER}',
            "blank_US_East_day1.csv": "",
            "headless_US_East_day1.csv": None,
        }
        lines = [("bare_US_East_day3.csv", 1, HEADER)]
        for file, header in headers.items():
            lines += [] if header is None else [(file, 1, header)]
            line_numbers = self.sample(range(2, 400), 150 if header == HEADER else 20)
            lines += [(file, line_no, self._line()) for line_no in line_numbers]
        return [
            {"file_name": file, "line_no": line_no, "line_text": text}
            for file, line_no, text in lines
        ]

    def _line(self) -> str:
        line = ",".join(self._field(field_type) for field_type in FIELDS.values())
        malformed_lines = [
            "",
            " ",
            line[: self.randrange(len(line))],
            f"{line},",
            f'{line}"',
            f'"1"{line}',
        ]
        return self.choice(malformed_lines) if self.random() < 0.12 else line

    def _field(self, field_type: str) -> str:
        if self.random() < 0.03:
            value = self.choice(
                [
                    *_EDGE_CASE_STRINGS,
                    '",',
                    '""',
                    "\t1",
                    "😀" * 20,
                    "#" * 21,
                    'y",' * 2_000,
                ]
            )
        elif field_type == TEXT:
            value = self.choice(["a"] * 8 + [" b"])
        elif field_type == DATE:
            value = self._spelled(self._day())
        elif field_type == ID:
            template = self.choice(["{}", "{}", " 0{}.0 ", "{}.5", "9" * 17 + "{}"])
            value = template.format(self._key(60))
        else:
            value = self.choice(
                ["12", "12.00", " -0.5", "1,250.00", "1.234", "9" * 13, "9" * 14]
            )
        must_quote = '"' in value or "," in value or self.random() < 0.1
        return '"{}"'.format(value.replace('"', '""')) if must_quote else value
