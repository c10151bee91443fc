"""Generate a small edge-case snapshot. All data is synthetic, including the malformed text."""

import random
from datetime import datetime, timedelta

from tests.builders import (
    HOUR,
    INF,
    MICROSECOND,
    NAN,
    day_end,
    label,
    make_measurement_line,
)

_SOURCES = [
    "",
    "007",
    "7",
    "é",
    "\U0001f600",
    "～",
    *(f"m{number}" for number in range(22)),
]
_CHANNELS = ["GDT"] * 6 + ["ELC", "TMP", "gdt", ""]
_TAG_VALUES = {
    "zipCode": ["1000"] * 6
    + ["2000"] * 4
    + ["", "channel", " 1000", "10,00", "(30)", None],
    "segment": ["office", "office", "shop", "household", "Office", "", None],
    "region": [
        "Li\xe8ge",
        "Lie\N{COMBINING GRAVE ACCENT}ge",
        "LI\xc8GE\xa0",
        "a  b",
        "A\tb",
        None,
    ],
    "tariff": ["night", "day", "day", None],
    "asset": [f"a{number}" for number in range(25)] + ["", None],
    "Asset": ["a1"],
    "parent": [*_SOURCES, "unknown", None],
    "kind": ["channel", "meter"],
    "": ["", "a=b"],
    "a/b=c": ["line\nbreak", "%41"],
}
_NUMBERS = [
    "7",
    ".5",
    "5.",
    "1E3",
    "1.5d",
    "+2f",
    "-NaN",
    "-Infinity",
    "",
    "nan",
    "inf",
    "٣",
]
_INTEGERS = [
    "+7",
    "-0",
    "007",
    "2147483648",
    "1.0",
    "",
    "9" * 30,
    "1459461600",
    "7258118400000",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tags = _tags(rng)
    return {
        "daily_measurements": _generate_measurements(rng),
        "measurement_lines": _generate_deliveries(rng),
        "source_tags": tags,
        "tag_lines": list(enumerate(_generate_tag_lines(rng, tags, "{}"))),
        "stored_tag_lines": [
            (text,) for text in _generate_tag_lines(rng, tags, "({})")
        ],
        "consolidations": _generate_consolidations(rng),
        "rollup_lines": _generate_tree_listing(rng),
        "run_requests": _generate_requests(rng),
        "tag_history": _generate_dated_tags(rng, tags),
    }


def _generate_edge_case_number(rng: random.Random, base_value: float) -> float | None:
    if rng.random() < 0.01:
        return rng.choice([None, NAN, INF, -INF, 0.0, -base_value, 99 * base_value])
    return base_value


def _generate_measurements(rng: random.Random) -> list[tuple]:
    offsets = [0 * HOUR] * 12 + [
        MICROSECOND,
        -MICROSECOND,
        1000 * MICROSECOND,
        HOUR,
        4.5 * HOUR,
    ]
    rows = {}
    for source in _SOURCES[:-2]:
        for channel in sorted(set(rng.choices(_CHANNELS, k=3))):
            baseline = rng.choice([0, 3, 20, 20, -4])
            level_shift_day = rng.randint(-20, 90)
            coverage, total = rng.choice([1, 1, 0.9, 0.3]), 0.0
            for day in range(rng.choice([-35, -35, 10]), rng.choice([-2, 47, 47, 47])):
                for _ in range(
                    rng.choice([1, 1, 1, 2]) if rng.random() < coverage else 0
                ):
                    if rng.random() > 0.5:
                        total = (
                            baseline
                            * rng.randint(64, 96)
                            / 64
                            * (4 if day > level_shift_day else 1)
                        )
                    measures = [
                        _generate_edge_case_number(rng, value)
                        for value in (total, total / 2, total / 32)
                    ]
                    count = rng.choice([24] * 40 + [1, 0, -1, None, 2**31 - 1])
                    rows[source, channel, day_end(day) + rng.choice(offsets)] = (
                        *measures,
                        count,
                    )
    for source in ["steady1", "steady2", "steady3"]:
        for day in range(1, 31):
            rows[source, "GDT", day_end(day)] = (float(rng.randint(1, 9)), 9.0, 0.0, 24)
    return [(*key, *measures) for key, measures in rows.items()]


def _corrupt_line(rng: random.Random, text: str) -> str | None:
    fields = text.split(",")
    index = rng.randrange(len(fields))
    match rng.randrange(40):
        case 0:
            return rng.choice([None, "", ",,,,,,,", " ", "()"])
        case 1:
            fields = fields[:-1]
        case 2:
            fields[-1] = rng.choice(["", " ", "()", "( )"])
        case 3:
            fields += rng.choice([["extra"], ["", ""], [" ", "x"], ["\t"]])
        case 4 | 5:
            fields[index] = (
                rng.choice(" \t\r\n\x00\x1f") + fields[index] + rng.choice(" \n\x01")
            )
        case 6:
            fields[index] += rng.choice([" ", "\x7f", "\nx", " (east)", '"', " "])
    return ",".join(fields)


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    rows, received_at = [], day_end(26)
    for file_no in range(24):
        received_at += rng.choice([0 * HOUR, 24 * HOUR, 24 * HOUR, 72 * HOUR])
        received_at += MICROSECOND if file_no == 15 else 0 * HOUR
        arrival_day = (received_at - day_end(0)).days
        for _ in range(40):
            day = rng.choice(
                [
                    arrival_day,
                    arrival_day,
                    arrival_day - 2,
                    arrival_day + 1,
                    rng.randint(-1, 31),
                    -17000,
                ]
            )
            fields = make_measurement_line(
                rng.choice(_SOURCES[:4] * 8 + _SOURCES),
                day_end(day) + rng.choice([0, 0, 0, 0, 1000]) * MICROSECOND,
                rng.choice([1.0, 1.0, 2.5, NAN]),
                high=rng.choice([2.0] * 12 + [4.0, 9.0, 0.0, INF]),
                channel=rng.choice(_CHANNELS),
            ).split(",")
            if file_no % 3 == 0 and rng.random() < 0.5:
                index = rng.randrange(2, 7)
                fields[index] = rng.choice(_INTEGERS if index in (2, 6) else _NUMBERS)
            text = (
                _corrupt_line(rng, ",".join(fields))
                if file_no % 2
                else ",".join(fields)
            )
            rows.append((7 * len(rows) - 50, f"drop/{file_no}.csv", received_at, text))
    rng.shuffle(rows)
    return rows


def _tags(rng: random.Random) -> list[tuple]:
    tags = [
        (source, channel, key, rng.choice(values))
        for source in _SOURCES[:10] + _SOURCES[12:]
        for channel in sorted({"GDT", rng.choice(_CHANNELS)})
        for key, values in _TAG_VALUES.items()
        for _ in range(rng.choice([0, 0, 1, 1, 1, 1, 2]))
    ]
    return tags + rng.sample(tags, 30)


def _generate_dated_tags(rng: random.Random, tags: list[tuple]) -> list[tuple]:
    bounds = [None] * 6 + [datetime(1970, 1, 1), datetime(2099, 1, 1)]
    bounds += [day_end(day) for day in (0, 9, 20, 30, 67, 90)]
    bounds += [day_end(9) - MICROSECOND, day_end(20) + HOUR, day_end(67) + MICROSECOND]
    rows = [
        (*tag, *rng.choices(bounds, k=2))
        for tag in tags
        for _ in range(rng.randint(0, 4))
    ]
    return rows + rng.sample(rows, 30)


def _generate_tag_lines(
    rng: random.Random, tags: list[tuple], template: str
) -> list[str | None]:
    texts = (
        ",".join(field or "" for field in tag) for tag in rng.choices(tags, k=len(tags))
    )
    return [
        text and template.format(text)
        for text in (_corrupt_line(rng, text) for text in texts)
    ]


def _generate_consolidations(rng: random.Random) -> list[tuple]:
    windows = [
        ("day", label(day - 1), label(day)) for day in [*range(-123, -58), 1, 2, 30, 31]
    ]
    windows += [
        ("month", label(0), label(30)),
        ("month", label(-366), label(-336)),
        ("month", label(-213), label(-183)),
        ("Day", label(-71), label(-70)),
        ("day", label(-72), label(-70)),
        ("day", "2015-11-30T00:00:00.000+02:00", "2015-11-31T00:00:00.000+02:00"),
        ("day", "2015-12-01T00:00:00+02:00", "2015-12-02T00:00:00+02:00"),
        ("day", f"{label(0)} {label(1)}", ""),
        ("", "", "../x"),
    ]
    return [
        ("zipCode", value, channel, *window, *_generate_rollup_measures(rng))
        for window in windows
        for value in ["1000", "2000", "", "gone"]
        for channel in ["GDT", "gdt"]
        if value == "1000" or rng.random() < 0.7
    ]


def _generate_rollup_measures(rng: random.Random) -> tuple:
    min_max = rng.choice(
        [(1.0, 2.0), (2.0, 1.0)] * 3 + [(NAN, 1.0), (INF, NAN), (0.0, 3.0)]
    )
    total = _generate_edge_case_number(rng, rng.choice([5.0] * 5 + [NAN]))
    return total, *min_max, rng.choice([2**40] * 30 + [0, None])


def _generate_tree_listing(rng: random.Random) -> list[tuple]:
    folders = [
        f"consolidation/day/{label(day)}" for day in [*range(-70, -58), *range(1, 9)]
    ]
    folders += [f"consolidation/month/{label(day)}" for day in (30, -1, -336)]
    folders += [
        f"consolidation/day/{label(9)}/",
        f"consolidation//day/{label(10)}",
        "../up",
        "",
    ]
    folders += [
        f"consolidation/day/{label(11)}/old",
        f"backup/day/{label(12)}",
        "consolidation",
    ]
    folders += ["consolidation/day/", "consolidation/day", "consolidation/day/copy"]
    folders += ["consolidation/day/2016-02-30T00:00:00.000+02:00"]
    rows = []
    for index, folder in enumerate(folders):
        rows.append((folder, "_SUCCESS" if index % 7 else "_success", None))
        for _ in range(6):
            measures_text = (
                str(_generate_rollup_measures(rng))
                .replace("nan", "NaN")
                .replace("inf", "Infinity")
            )
            key = rng.choice(["zipCode"] * 5 + ["zipcode", ""])
            text = (
                f"({key},{rng.choice(['1000', '2000', '', '(x)'])},{measures_text[1:]}"
            )
            file_name = rng.choice(["part-00000"] * 8 + [".hidden", "_temporary"])
            rows += [(folder, file_name, _corrupt_line(rng, text))] * rng.choice(
                [1, 1, 2]
            )
    return rows


def _generate_requests(rng: random.Random) -> list[tuple]:
    def generate_bound(day: int) -> str:
        offset, minutes = rng.choice(
            [
                ("+02:00", 120),
                ("Z", 0),
                ("-00:00", 0),
                ("-03:30", -210),
                ("+18:00", 1080),
            ]
        )
        local_time: datetime = day_end(day) + timedelta(
            minutes=minutes + rng.choice([0, 0, 0, 60])
        )
        return local_time.isoformat() + rng.choice(["", "", ".000", ".001"]) + offset

    valid_bound = "2016-05-01T00:00:00Z"
    invalid_bounds = [
        None,
        "",
        f" {valid_bound}",
        f"{valid_bound}\n",
        "2016-04-01T24:00:00Z",
        "2016-04-31T00:00:00Z",
    ]
    suffixes = ["00+18:01", "60Z", "00.5Z", "00z", "00+02:60"]
    invalid_bounds += [f"2016-04-01T00:00:{suffix}" for suffix in suffixes]
    requests = [
        (
            granularity,
            rng.choice(_CHANNELS),
            generate_bound(start),
            generate_bound(start + rng.randint(0, 35)),
        )
        for granularity in ["day", "month"]
        for start in rng.choices(range(-35, 40), k=12)
    ]
    requests += [("day", "GDT", text, valid_bound) for text in invalid_bounds]
    requests += [
        requests[0],
        ("Day", None, valid_bound, valid_bound),
        ("day", None, None, valid_bound),
    ]
    requests += [
        (None, "GDT", valid_bound, valid_bound),
        ("month", "GDT", valid_bound, valid_bound),
    ]
    return [(index - 3, *request) for index, request in enumerate(requests)]
