"""A small edge-case dataset that stress-tests every query.

All data is synthetic, and much is deliberately corrupted. Values are sampled from short lists, so ties are common.
The data is also skewed: one contract, one contractor and one coordinate each account for about a third of the rows.
"""

from __future__ import annotations

import datetime
import math
import random

from tests.builders import (
    csv_line,
    feature,
    feed_timestamp,
    raw_contract,
    saved_filter,
    square,
)

KEYS = [f"K{number:03d}" for number in range(150)] + ["k001", "\t", "Ａ1", "😀5"]
DESCRIPTIONS = [
    "River dike, km 1",
    "RIVER  DIKE km 1!",
    'Classroom "A" building (5 rooms)',
    "Bypass road,\nkm 7 (1200 m)",
    "ñandú İzmir ΟΔΟΣ m² ٣",
    "?!",
    "road " * 400 + "landslide",
]
CATEGORIES = [
    "Roads",
    "roads",
    "Straße",
    "Road Bridge",
    "Flood",
    "Buildings",
    "Other",
    "Unknown",
    "All",
    *"abcdef",
]
STATUSES = [
    "Completed",
    "completed",
    "On-Going",
    "Ongoing",
    "Not Started",
    "Terminated",
    "Suspended",
    "Unknown",
]
REGIONS = ["North", "north", "Region Pell'Anor", "South  Side", "All"]
PROVINCES = [
    "Upland 1st DEO",
    "Upland\t DEO",
    "upland 2nd deo",
    "Upland DEO ",
    "RODEO",
    "DEO",
    "Peña\xa0DEO",
    "Bay",
]
CONTRACTORS = [
    "Acme (1)",
    "Acne (2)",
    "ACME. (003)",
    "Cme (3)",
    "Peña (4)",
    "Pena (5) (6)",
    "No Licence",
    "(7)",
]
CONTRACTORS += [
    f"Firm {letter * 3} ({number})"
    for number, letter in enumerate("ABCDEFGHIJKLMNOPQRSTUVWX", start=10)
]
CONTRACTORS += [f"Too Long ({'9' * 19})"]
BUDGETS = [
    0.005,
    1.005,
    2.675,
    999.0,
    999_950.0,
    1e6,
    1e6,
    1.1e6,
    1e7,
    1e7,
    12_345_678.9125,
    6e7,
    2e9,
    3e12,
]
DATES = [
    datetime.date(year, month, day)
    for year in (2019, 2021, 2025)
    for month, day in ((1, 1), (4, 1), (6, 30))
]
DATES += [
    datetime.date(1900, 1, 1),
    datetime.date(2024, 2, 29),
    datetime.date(2099, 12, 31),
    None,
    None,
]
YEARS = [
    "2016",
    "2020",
    "2021",
    "2021",
    "2024",
    "2025",
    " 2022\t",
    "2021.0",
    "2022.5",
    "FY21",
    "202",
    "0",
    "",
    None,
]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (None, 150.5),
    (150.5, 15.5),
    (math.nan, 1.0),
    (1.0, 180.0),
    (1.0, -179.9999),
    (90.0, 7.0),
]
TASKS = ["piles", "Piles", "paving", "Unknown", None]


class _RandomSampler(random.Random):
    def text(self, values: list[str]) -> str | None:
        value = self.choice(values)
        return self.choice(
            [value] * 12
            + [f" {value}\xa0", f"\u3000{value}", f"{value}\t", "", "  ", None]
        )

    def key(self) -> str | None:
        return self.text(KEYS[:1] if self.random() < 1 / 3 else KEYS)

    def contractor(self) -> str | None:
        start = self.randrange(len(CONTRACTORS))
        members = self.choices(
            CONTRACTORS[start : start + 3], k=self.choice([1, 1, 1, 1, 2, 3])
        )
        return self.text(
            CONTRACTORS[:1] if self.random() < 1 / 3 else [" / ".join(members)]
        )

    def point(self) -> tuple[float | None, float | None]:
        clustered = (15.5 + self.uniform(0, 0.003), 150.5 + self.uniform(0, 0.003))
        scattered = (self.uniform(14, 20), self.uniform(149, 155))
        return self.choice(
            [
                (15.5, 150.5),
                (15.5, 150.5),
                clustered,
                clustered,
                scattered,
                self.choice(EDGE_CASE_COORDINATES),
            ]
        )

    def contract(self) -> dict:
        budget = self.choice([*BUDGETS, None, 0.0, -5.0])
        latitude, longitude = self.point()
        location = {"region": self.text(REGIONS), "province": self.text(PROVINCES)}
        return raw_contract(
            self.key(),
            description=self.text(DESCRIPTIONS),
            category=self.text(CATEGORIES[:1] if self.random() < 1 / 3 else CATEGORIES),
            status=self.text(STATUSES),
            budget=budget,
            amountpaid=self.choice(
                [
                    None,
                    0.0,
                    -7.0,
                    2.5,
                    3.5,
                    5e5,
                    budget,
                    (budget or 0) + 1,
                    (budget or 0) + 2,
                ]
            ),
            progress=self.choice(
                [
                    None,
                    0.0,
                    -0.004,
                    -1.0,
                    0.125,
                    25.0,
                    50.05,
                    75.0,
                    99.995,
                    100.0,
                    120.0,
                ]
            ),
            location=self.choice([location] * 15 + [None]),
            contractor=self.contractor(),
            startdate=self.choice(DATES),
            completiondate=self.choice(DATES),
            infrayear=self.choice(YEARS),
            programname=self.text(["Core Plan", "core plan"]),
            sourceoffunds=self.text(["General Budget", "Levy"]),
            latitude=latitude,
            longitude=longitude,
        )

    def report(self, update_id: int, invalid_fraction: float) -> dict:
        day = self.choice([-1, 0, 30, 31, 60, 62, 123, 183, self.uniform(-3, 183)])
        delay = self.choice([0, 0, 0.5, -0.25, -1e-6, 7, 7.5, 14, 14.5, 60])
        envelope = {
            "update_id": update_id,
            "reported_at": feed_timestamp(day),
            "published_at": feed_timestamp(day + delay),
        }
        non_finite_override = {
            self.choice(["budget", "amountpaid", "progress"]): self.choice(
                [math.nan, math.inf]
            )
        }
        invalid_override = self.choice(
            [
                non_finite_override,
                {"budget": 0.004},
                {"budget": 1e16},
                {"amountpaid": 1e19},
            ]
        )
        return (
            envelope
            | self.contract()
            | (invalid_override if self.random() < invalid_fraction else {})
        )

    def detail(self) -> dict:
        procurement = {
            "procedure_name": self.choice(["Open bidding"] * 4 + ["Negotiated", None]),
            "approved_budget": self.choice(
                [*BUDGETS, 1_005_000.0, 0.0, math.inf, None]
            ),
            "award_date": self.choice(DATES[:2] + [None]),
        }
        components = [
            {"task": self.choice(TASKS), "cost": self.choice([5e5, 1e6, -0.25, None])}
            for _ in range(3)
        ]
        return {
            "contractid": self.key(),
            "remarks": self.text(
                [
                    "Heavy rain stopped the dike. Heavy rain again.",
                    "A landslide buried the road.",
                ]
            ),
            "procurement": self.choice([procurement] * 6 + [None]),
            "components": self.choice(
                [
                    components,
                    components[:1],
                    [*components, None, components[0]],
                    [],
                    None,
                ]
            ),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))


def _generate_csv_lines(sampler: _RandomSampler) -> list[str]:
    valid_lines = [
        csv_line(row)
        for row in sampler.with_copies(
            [sampler.contract() | {"latitude": 15.5} for _ in range(80)]
        )
    ]
    invalid_overrides = [
        {"budget": "1,234.00"},
        {"budget": "1d"},
        {"progress": "NaN"},
        {"progress": " 4"},
    ]
    invalid_overrides += [
        {"startdate": "2023-02-30"},
        {"startdate": "2023-1-5"},
        {"location": "North"},
        {"location": "[1]"},
    ]
    invalid_overrides += [{"location": '{"region": "North"} and more'}]
    line = csv_line(raw_contract("RAGGED"))
    malformed_lines = [
        line + ",extra",
        line.rpartition(",")[0],
        line.replace("Roads", '"Roads'),
        "",
    ]
    return (
        valid_lines
        + [
            csv_line(raw_contract(f"M{i}", **override))
            for i, override in enumerate(invalid_overrides)
        ]
        + malformed_lines
    )


def generate_edge_case_tables(
    seed: int, invalid_fraction: float = 0.08
) -> dict[str, list[dict]]:
    """Generate rows for each table. About ``invalid_fraction`` of the updates have an amount invalid for publishing."""
    sampler = _RandomSampler(seed)
    contracts = [sampler.contract() for _ in range(420)]
    near_duplicates = [
        row | {name: sampler.contract()[name]}
        for row, name in zip(contracts, list(contracts[0]) * 3)
    ]
    curated_categories = [
        "Roads",
        "Bridges",
        "Flood Control",
        "Buildings",
        "Other",
        "roads",
        None,
    ]
    return {
        "raw_contracts": sampler.with_copies(contracts + near_duplicates),
        "contract_updates": sampler.with_copies(
            [sampler.report(i, invalid_fraction) for i in range(400)]
        ),
        "contract_details": sampler.with_copies([sampler.detail() for _ in range(150)]),
        "csv_records": [
            {"record_id": i, "csv_text": text}
            for i, text in enumerate(_generate_csv_lines(sampler))
        ],
        "category_labels": [
            {
                "label_id": i,
                "contractid": sampler.key(),
                "curated_category": sampler.choice(curated_categories),
            }
            for i in range(150)
        ],
        "region_features": [
            feature(1, "North", "Upland", [square(150, 15, 3), square(151, 16, 1)]),
            feature(
                2, "NORTH", "UPLAND", [square(151.2, 16.2, 0.6)], [square(152, 17, 2)]
            ),
            feature(3, "NORTH", "Upland", [square(149, 14, 1.2)]),
            feature(4, "South Side", "Peña"),
            feature(5, None, None, [square(153, 14, 2)]),
            feature(6, "Atlantis", "Bay", [square(-10, -10, 20)]),
            {"feature_id": 7, "feature_json": "{}"},
            {"feature_id": 8, "feature_json": '{"properties": {"region": "North"'},
        ],
        "dashboard_filters": [
            saved_filter(1),
            saved_filter(2, budget_min=5),
            saved_filter(3, filter_scope="local"),
            saved_filter(
                4,
                filter_scope="local",
                budget_min=1,
                budget_max=10,
                progress_min=25,
                progress_max=75,
            ),
            saved_filter(
                5,
                filter_scope="local",
                region="North",
                budget_max=2**31 - 1,
                date_from=DATES[3],
            ),
            saved_filter(6, region="Region Pell'Anor", category="ROADS"),
            saved_filter(7, category="ALL"),
            saved_filter(8, region="' OR 1=1 --"),
        ],
        "lineitem": [
            {"price": price} for price in (float("nan"), float("nan"), None, None, 1.5)
        ],
        "documents": [
            {"a.b": dotted_value, "text": text}
            for dotted_value, text in ((None, "x"), ("x", None), (" ", "\t"))
        ],
        "embeddings": [{"id": 1, "vector": vector} for vector in ([0.5], [], None)],
    }
