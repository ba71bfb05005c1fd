"""Small source tables covering edge cases: nulls, ties, boundary values, unusual strings and malformed files.

All names, addresses and corrupt lines are synthetic. The tables satisfy only the constraints that the real
sources guarantee, such as keys and the structure of the change feed.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tillhouse.sources.tables import SCHEMAS, table_path

BOUNDARY_IDS = [-(2**63), -61, -1, 0, 1, 2, 3, 60, 99_999, 2**31, 2**53 + 1, 2**63 - 1]
# Exclude both extremes, so two ids match no customer and new ids above the maximum do not overflow.
CUSTOMER_IDS = BOUNDARY_IDS[1:-1]
NAMES = [
    "Ann",
    "ann ",
    " Ann",
    "Émile Ø",
    "ミカ",
    "😀 face",
    "O'Neil",
    'a "b", c\\',
    "x\ty  z",
]
NAMES += ["", " ", "NULL", "L" * 130]
TEXTS = [*NAMES, "two\nlines", "cr\r\nlf", "a/b=c%41", "\x01"]
EMAILS = [
    None,
    "",
    "a@mail.example",
    "A@mail.example ",
    "no-at-sign",
    "e" * 101 + "@mail.example",
]
PRODUCTS = [
    "Lamp",
    "lamp  ",
    " Lamp",
    "LAMP\t",
    "Décor",
    "DÉCOR ",
    'Pan, 12"',
    "",
    "a\\b/\x01\n😀",
    "Ｚ",
]
PRICES = [
    Decimal(text)
    for text in ("0.00", "0.01", "0.05", "19.99", "19.99", "1234.55", "99999999.99")
]
AMOUNTS = [None, Decimal("-19.99"), Decimal("-99999999.99"), *PRICES]
DAYS = [
    dt.date.fromisoformat(text)
    for text in (
        "1500-03-01 1969-12-31 2020-01-01 2023-01-01 2023-01-02 2024-01-01 2024-02-29 2024-06-21 2024-06-22 "
        "2024-06-27 2024-06-28 2025-06-28 2025-12-29 2026-01-01 2026-03-31 2026-06-26 2026-06-29 2026-12-31 9000-12-31"
    ).split()
]
TIMES = [
    dt.datetime.combine(day, time)
    for day in DAYS[1:-1]
    for time in (dt.time.min, dt.time.max)
]

CUSTOMER_HEADER = "customer_id,customer_name,email,phone,address,created_at"
SALES_HEADER = "SalesID,CustomerID,ProductName,SalesAmount,SalesDate"

# Raw field values as they appear in a CSV file.
INTEGER_FIELDS = [
    "1",
    "2",
    "7",
    " 7 ",
    "007",
    "-3",
    '"8"',
    "",
    "+5",
    "1.0",
    "n/a",
    "2147483648",
    "9223372036854775808",
]
DECIMAL_FIELDS = [
    "1.50",
    "2",
    " 3.005 ",
    "0.004",
    "-1.5",
    "",
    ".5",
    "1e3",
    "99999999.995",
    "NaN",
    '"1,5"',
]
DATE_FIELDS = [
    "2024-01-01",
    " 2024-12-31 ",
    "2025-06-21",
    "",
    "2023-02-29",
    "2024-1-5",
    "21/06/2024",
    "0001-01-01",
]
TEXT_FIELDS = [
    "Ann",
    " é b ",
    '"a, b"',
    r'"say \"hi\" \\"',
    r"c:\d",
    "",
    '""',
    'x"y',
    "#1",
    "😀" * 60,
    "W" * 210,
]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all source tables to ``data_dir``. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_landing_rows(path: str, lines: Sequence[str]) -> list[tuple]:
    """Build the landing table rows for one file, with non-contiguous line numbers."""
    folder, file_name = path.rsplit("/", 1)
    return [
        (folder, file_name, 5 + index * 3_000_000, line)
        for index, line in enumerate(lines)
    ]


class EdgeCaseTableGenerator:
    """Generate rows for each table by sampling the value pools above. Output is deterministic for a given seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.pick = self._random.choice

    def all(self) -> dict[str, list[tuple]]:
        """Generate every table, with its rows in random order."""
        tables = {name: list(getattr(self, name)()) for name in SCHEMAS}
        for rows in tables.values():
            self._random.shuffle(rows)
        return tables

    def draw(self, *pools: Sequence) -> tuple:
        return tuple(map(self.pick, pools))

    def rarely(self) -> bool:
        return self._random.random() < 0.12

    def departments(self) -> Iterator[tuple]:
        for department_id, name in enumerate(
            ["Engineering", "engineering", "HR", "Décor/Design", "Unstaffed"]
        ):
            yield (department_id, name, *self.draw(NAMES, PRICES, TIMES))

    def employees(self) -> Iterator[tuple]:
        deep_hierarchy = {emp_id: emp_id - 1 for emp_id in range(101, 135)}
        cycles = {200: 201, 201: 200, 202: 202, 203: 200}
        salaries = [
            Decimal(text)
            for text in (
                "0.00",
                "80000.00",
                "94999.99",
                "95000.00",
                "95000.05",
                "250000.01",
            )
        ]
        for emp_id, manager_id in {
            **dict.fromkeys(BOUNDARY_IDS, 100),
            100: None,
            300: None,
            **deep_hierarchy,
            **cycles,
        }.items():
            details = self.draw([None, "555"], DAYS, salaries, range(4))
            yield (
                emp_id,
                *self.draw(NAMES, NAMES),
                f"{emp_id}@staff.example",
                *details,
                manager_id,
                not self.rarely(),
            )

    def retail_customers(self) -> Iterator[tuple]:
        for customer_id in [*CUSTOMER_IDS, 500]:
            countries = ["US", "USA", "UK", "de", "FR"]
            tiers = ["Bronze", "Silver", "Silver", "Platinum"]
            details = self.draw(
                [None, ""], TEXTS, countries, tiers, TIMES, [True, True, False, None]
            )
            yield (
                customer_id,
                *self.draw(TEXTS, TEXTS),
                f"c{customer_id}@mail.example",
                *details,
            )

    def products(self) -> Iterator[tuple]:
        for product_id in [*BOUNDARY_IDS, *range(500, 510)]:
            categories = ["Bath", "bath", "ALL CATEGORIES", ""]
            yield (
                product_id,
                *self.draw(
                    PRODUCTS,
                    categories,
                    PRICES,
                    [0, 0, 5, 2**31 - 1],
                    [0, 5],
                    [True, False],
                    TIMES,
                ),
            )

    def retail_orders(self) -> Iterator[tuple]:
        statuses = [
            "Pending",
            "Processing",
            "Shipped",
            "Delivered",
            "Delivered",
            "Cancelled",
        ]
        discounts = [
            Decimal(text) for text in ("0.00", "0.01", "33.33", "50.00", "100.00")
        ]
        for order_id in [*BOUNDARY_IDS, *range(100, 170)]:
            yield (
                order_id,
                *self.draw(
                    CUSTOMER_IDS,
                    BOUNDARY_IDS[:4],
                    TIMES,
                    [None, *TIMES],
                    statuses,
                    NAMES,
                    ["US"],
                    discounts,
                ),
            )

    def order_items(self) -> Iterator[tuple]:
        for index in range(200):
            yield (
                index * 2**40,
                *self.draw(
                    [*BOUNDARY_IDS, *range(100, 160)],
                    BOUNDARY_IDS,
                    [1, 1, 2, 3, 2**31 - 1],
                    PRICES,
                ),
            )

    def sales_feed(self) -> Iterator[tuple]:
        for _ in range(300):
            ids = [None, *BOUNDARY_IDS, *range(100, 200)]
            names = [None, "Unknown", *PRODUCTS]
            sale = self.draw(
                ids, [None, *BOUNDARY_IDS], names, AMOUNTS, [None, *DAYS], TIMES
            )
            yield from [sale] * (3 if self.rarely() else 1)

    def customer_extracts(self) -> Iterator[tuple]:
        ids = [None, *BOUNDARY_IDS, *range(100, 120)]
        phones = [None, "5", "5" * 21]
        addresses = [None, "a\nb", "A" * 501]
        pools = (
            [None, *TEXTS],
            EMAILS,
            phones,
            addresses,
            [None, "", "US"],
            [None, *DAYS],
        )
        baseline = {customer_id: self.draw(*pools) for customer_id in ids}
        for week, load_date in enumerate(DAYS[-7:-2]):
            for customer_id in self._random.choices(ids, k=45):
                values = [
                    self.pick(pool) if self.rarely() else value
                    for pool, value in zip(pools, baseline[customer_id])
                ]
                yield (
                    customer_id,
                    *values,
                    load_date,
                    week * 2**40 + self.pick([0, 1]),
                )

    def staff_feed(self) -> Iterator[tuple]:
        departments = [
            None,
            "",
            *["Engineering"] * 2,
            "Engineering ",
            "HR",
            "Marketing",
            "Décor/Design",
            "NULL",
        ]
        salaries = [
            None,
            float("nan"),
            0.0,
            -0.5,
            69_999.99,
            70e3,
            75e3,
            90e3,
            95e3,
            100e3,
            12_345_678_901.5,
        ]
        hire_dates = [None, "", "2019-08-31", "2024-02-29", "2021-01-03", "2026-12-29"]
        hire_dates += ["2023-02-29", " 2020-01-01", "2020-1-1"]
        skills = [
            None,
            [],
            [None],
            ["sql", "SQL", "sql"],
            ["é", None, "", "😀", "Ｚ"],
            ["sql", "go"],
        ]
        for index in range(150):
            person = self.draw(
                [None, *BOUNDARY_IDS, *range(100, 130)],
                [None, *TEXTS],
                departments,
                [None, "", "Ås", "Ulm"],
            )
            employment = self.draw(
                salaries,
                [None, float("nan"), 1.5, 10.0],
                hire_dates,
                [None, "Active", "Inactive"],
            )
            yield (
                index * 2**40,
                *person,
                *employment,
                *self.draw(skills, [None, "BSc"], [0, 0, 1, 2, 3]),
            )

    def order_changes(self) -> Iterator[tuple]:
        statuses = [None, "COMPLETED", "COMPLETED", "completed", "PENDING"]
        pools = (
            BOUNDARY_IDS,
            [None, *DAYS],
            [None, "P-1", ""],
            [None, 1],
            [None, *PRICES],
            AMOUNTS,
            statuses,
        )
        orders = {}
        for version in (0, 1, 9, 10, 11, 17, 18, 20, 23, 24, 25, 30):
            commit = (
                version,
                dt.datetime(2026, 5, 29) + dt.timedelta(days=version),
                self.pick(["WRITE", "MERGE"]),
            )
            for order_id in self._random.sample(BOUNDARY_IDS, 7):
                before = orders.pop(order_id, None)
                after = self.draw(*pools)
                if before is None:
                    images = {"insert": after}
                else:
                    update = {
                        "update_preimage": before,
                        "update_postimage": before if self.rarely() else after,
                    }
                    images = self.pick([{"delete": before}, update, update])
                for change_type, image in images.items():
                    yield (order_id, *image, change_type, *commit)
                if "delete" not in images:
                    orders[order_id] = image

    def csv_lines(
        self, header: str, pools: Sequence[Sequence[str]], num_records: int
    ) -> list[str]:
        lines = [header]
        for _ in range(num_records):
            line = ",".join(self.draw(*pools))
            malformed = [
                "",
                "   ",
                header,
                f"{line},surplus",
                f"{line},",
                line[: self._random.randrange(len(line) + 1)],
            ]
            lines.append(self.pick(malformed) if self.rarely() else line)
        return lines

    def record(self, **pools: Sequence) -> dict:
        """Generate a JSON object with one unexpected field. Any other field may be null or missing."""
        fields = {
            key: None if self.rarely() else self.pick(pool)
            for key, pool in pools.items()
            if not self.rarely()
        }
        return {**fields, "surplus": [{"id": "x"}]}

    def json_text(self, document, indent: int | None = None) -> str:
        text = json.dumps(
            document, indent=indent, ensure_ascii=self.pick([True, False])
        )
        malformed = [
            text[:-1],
            text[: len(text) // 2],
            f"{text}]",
            f"{text},{text}",
            "",
        ]
        return self.pick(malformed) if self.rarely() else text

    def landing_lines(self) -> Iterator[tuple]:
        customer_spec = (
            CUSTOMER_HEADER,
            [
                INTEGER_FIELDS,
                TEXT_FIELDS,
                TEXT_FIELDS,
                ["", "5"],
                TEXT_FIELDS,
                DATE_FIELDS,
            ],
        )
        sales_spec = (
            SALES_HEADER,
            [INTEGER_FIELDS, INTEGER_FIELDS, TEXT_FIELDS, DECIMAL_FIELDS, DATE_FIELDS],
        )
        rep_emails = [f"{emp_id}@staff.example" for emp_id in BOUNDARY_IDS[:3]]
        csv_files = {
            "customer/a.csv": (*customer_spec, 60),
            "customer/_été 50%+[1]:x.csv": (*customer_spec, 20),
            "customer/north/deep/a.csv": (*customer_spec, 20),
            "customer/only_header.csv": (*customer_spec, 0),
            "customer/notes.txt": (*customer_spec, 3),
            "customers_old/a.csv": (*customer_spec, 3),
            "raw/sales/a.csv": (*sales_spec, 90),
            "raw/sales/.b.csv": (*sales_spec, 2),
            "raw/sales/only_header.csv": (*sales_spec, 0),
            "raw/sales/old/a.csv": (*sales_spec, 5),
            "datasets/products.csv": (
                "stock,product_id,note,price,product_name,category",
                [
                    INTEGER_FIELDS,
                    INTEGER_FIELDS,
                    ["x"],
                    DECIMAL_FIELDS,
                    TEXT_FIELDS,
                    TEXT_FIELDS,
                ],
                60,
            ),
            "datasets/stock_updates.csv": (
                "product_name,new_stock_qty",
                [["", "Nothing", *PRODUCTS[:6]], INTEGER_FIELDS],
                30,
            ),
            "datasets/sales_targets.csv": (
                "employee_email,target_year,target_amount",
                [
                    ["", "nobody", *rep_emails],
                    ["2023", " 2024", "2026", "x", ""],
                    DECIMAL_FIELDS,
                ],
                60,
            ),
            "datasets/odd name.v2.csv": (
                'a.b,A.B,"c, d",write',
                [["TRUE", " false"], ["9" * 400], DATE_FIELDS[:3], [""]],
                6,
            ),
            "datasets/only_header.csv": ("a,b", [], 0),
            "datasets/archive/products.csv": ("product_id", [INTEGER_FIELDS], 3),
        }
        for path, spec in csv_files.items():
            yield from make_landing_rows(path, self.csv_lines(*spec))
        yield from self.signup_files()
        yield from self.json_files()

    def signup_files(self) -> Iterator[tuple]:
        emails = [f"new{index}@mail.example" for index in range(150)] + [
            "C1@mail.example ",
            "NEW1@mail.example",
            "",
        ]
        pools = {
            "first_name": ["Ann", "é" * 50],
            "last_name": ["Lee", '"a, b"'],
            "email": emails,
            "city": ["Ulm"],
        }
        optional = {
            "phone": ["", "5"],
            "country": ["UK"] * 9 + [""],
            "loyalty_tier": ["Gold"] * 9 + ["gold"],
        }
        for index in range(25):
            header = [
                name for name in pools if index or name != "city"
            ] + self._random.sample(list(optional), 2)
            self._random.shuffle(header)
            lines = self.csv_lines(
                ",".join(header),
                [{**pools, **optional}[name] for name in header],
                index % 4,
            )
            yield from make_landing_rows(
                f"signups/{self.pick('aZé')}{index}.csv", lines
            )

    def json_files(self) -> Iterator[tuple]:
        order_lines = ["", "  "]
        for _ in range(40):
            items = [
                self.record(sku=TEXTS, qty=BOUNDARY_IDS)
                for _ in range(self.pick([0, 1, 3]))
            ]
            customer = self.record(id=BOUNDARY_IDS, name=TEXTS, tier=["Gold"])
            order = self.record(
                order_id=BOUNDARY_IDS,
                customer=[customer],
                items=[items],
                total=[1, 2.5e-7],
            )
            order_lines.append(self.json_text(order))
        yield from make_landing_rows("raw/orders/a.json", order_lines)

        dates = [field for field in DATE_FIELDS if field]
        pools = {
            "SalesID": BOUNDARY_IDS,
            "CustomerID": BOUNDARY_IDS,
            "ProductName": TEXTS,
            "SalesAmount": [3, 1.005, -2.675, 1e9, 1e-7],
        }
        for index in range(20):
            sales = [self.record(**pools, SalesDate=dates) for _ in range(index % 4)]
            document = sales[0] if len(sales) == 1 else sales
            yield from make_landing_rows(
                f"raw/sales_json/é{index}.json",
                self.json_text(document, indent=1).split("\n"),
            )

    def attempts(
        self,
        url: str,
        body: str,
        feed_id: int | None = None,
        page: int | None = None,
        day: int = 1,
    ) -> list[tuple]:
        """Generate up to four request attempts for ``url``, most of which succeed."""
        rows = []
        for attempt in self.pick([[1], [1], [1, 2], [1, 2, 3, 4], [2, 3]]):
            status = (
                self.pick([None, 204, 302, 404, 429, 429, 500, 503])
                if self.rarely()
                else 200
            )
            fetched_at = dt.datetime(2026, 6, day, self.pick([0, 23]))
            response_body = None if self.rarely() and self.rarely() else body
            retry_after = self.pick([None, 0, 7])
            rows.append(
                (
                    url,
                    attempt,
                    url.split("/")[1],
                    feed_id,
                    page,
                    fetched_at,
                    status,
                    retry_after,
                    response_body,
                )
            )
        return rows

    def listing(self, sizes: Sequence[int], **pools: Sequence) -> list[dict]:
        return [self.record(**pools) for _ in range(self.pick(sizes))]

    def api_responses(self) -> Iterator[tuple]:
        post_pools = {
            "id": BOUNDARY_IDS,
            "userId": BOUNDARY_IDS,
            "title": TEXTS,
            "body": TEXTS,
        }
        timestamps = [
            "2026-06-01T10:00:00Z",
            "2026-06-02T10:00:00Z",
            "2026-06-03T00:00:00Z",
            "1970-01-01T00:00:00Z",
        ]
        timestamps += [
            "2026-02-30T10:00:00Z",
            "2026-06-05 10:00:00",
            "2026-06-05T10:00:00+02:00",
            "2026-06-05T25:00:00Z",
        ]
        for feed_id in [None, *BOUNDARY_IDS]:
            address = self.record(city=TEXTS, zipcode=["00120"])
            users = self.listing(
                [0, 3],
                id=BOUNDARY_IDS,
                name=TEXTS,
                email=EMAILS,
                website=TEXTS,
                address=[address],
            )
            yield from self.attempts(
                f"/users/{feed_id}", self.json_text(users), feed_id
            )
            yield from self.attempts(
                f"/countries/{feed_id}", self.json_text(self.countries()), feed_id
            )
            export = self.csv_lines(CUSTOMER_HEADER, [TEXT_FIELDS] * 6, 6)
            yield from self.attempts(
                f"/customers_csv/{feed_id}",
                self.pick(["\n", "\r\n"]).join([*export, ""]),
                feed_id,
            )
            for page in range(self.pick([2, 5, 5])):
                posts = self.listing([0, 2] if page > 1 else [2], **post_pools)
                for url_suffix in "ab" if self.rarely() else "a":
                    yield from self.attempts(
                        f"/posts/{feed_id}/{page}{url_suffix}",
                        self.json_text(posts),
                        feed_id,
                        page,
                    )
            for day in (1, 2, 4):
                posts = self.listing([0, 3], **post_pools)
                yield from self.attempts(
                    f"/user_posts/{feed_id}/{day}",
                    self.json_text(posts),
                    feed_id,
                    day=day,
                )
                comments = self.listing(
                    [0, 4],
                    id=BOUNDARY_IDS,
                    postId=BOUNDARY_IDS,
                    body=TEXTS,
                    updated_at=timestamps,
                )
                yield from self.attempts(
                    f"/comments/{feed_id}/{day}",
                    self.json_text(comments),
                    feed_id,
                    day=day,
                )
        for index in range(40):
            items = self.listing(
                [0, 2],
                id=BOUNDARY_IDS,
                userId=BOUNDARY_IDS,
                title=TEXTS,
                completed=[True, False],
            )
            next_urls = [
                "",
                *(f"/todos/{index + offset}" for offset in (1, 1, 1, 1, 0, -2)),
            ]
            page = self.json_text(self.record(results=[items], next=next_urls))
            yield from self.attempts(
                f"/todos/{index}", page, page=None if index % 3 else 1
            )

    def countries(self) -> list[dict]:
        return self.listing(
            [0, 4],
            name=[self.record(common=TEXTS, official=TEXTS)],
            capital=[[], [None, "B"], ["Ås", "B"]],
            region=["North", "north", ""],
            subregion=TEXTS,
            population=[0, -5, 50_000, 1_250_000, 1_250_000, 2**62],
            area=[0, 2.5, 1e7],
            languages=[{}, {"zz": "Zed", "aa": None, "A a": "É"}, {"x": None}],
            currencies=[{}, {"ZZ": {"name": "mark"}, "AA": None}],
        )
