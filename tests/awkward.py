"""Generate a small edge-case dataset. All data, including the corrupted text, is synthetic.

It covers ids at the int64 limits, strings that collide with dashboard labels or CSV syntax, counts
that sum to zero, many ties, and data skew: one subject, one sample id and one set of counts each
account for a large share of the rows.
"""

from __future__ import annotations

import csv
import datetime as dt
from random import Random

from cytolake.schema import FLAT_COLUMNS, POPULATIONS, TIME
from tests.support import (
    BASE_TIMESTAMP,
    cohort,
    to_csv_text,
    line,
    project,
    sample,
    subject,
    upload,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1
EDGE_CASE_STRINGS = [None, "", "All", "N/A", "none", " padded "]
EDGE_CASE_STRINGS += [
    'a, "b"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    "#1",
    "黒色腫",
]
EDGE_CASE_NUMBERS = [None, "", "NA", " 7 ", "7.", "+7", "70E-1", "-0", ".5"]
EDGE_CASE_INTEGERS = [
    *EDGE_CASE_NUMBERS,
    "1e30",
    "1e999",
    "7f",
    "7\n",
    "inf",
    "0x1F",
    "７",
    "-",
]
EDGE_CASE_NAMES = [
    None,
    "NULL",
    "{0}",
    "{0}{0}7",
    "7",
    "{0}007",
    "{0} 7\t",
    "7{0}",
    "{0}-7",
    "{0}7.0",
    "{0}7\n",
]
EDGE_CASE_NAMES += ["{0}" + str(HIGHEST + 1)]
DUPLICATE_COUNTS = (100.0, 200.0, 300.0, 150.0, 250.0)
EDGE_CASE_COUNTS = [
    (0.0, 0.0, 0.0, 0.0, 0.0),
    (5.0, -5.0, 0.0, 0.0, 0.0),
    (900.0, -899.0, 1.0, 1.0, 1.0),
    (-1.0, -2.0, -3.0, -4.0, -5.0),
    (1.0, 199.0, 200.0, 200.0, 200.0),
    (0.0, 1.0, 1.0, 1.0, 1.0),
    (-0.0, 1.0, 1.0, 1.0, 1.0),
    (None, 1.0, 2.0, 3.0, 4.0),
    (1.0, 2.0, 3.0, 4.0, None),
    (None, None, None, None, None),
    (1e12, 0.25, 1.0, 1.0, 1.0),
]


def generate_edge_case_tables(seed=7):
    rng = Random(seed)
    lines = [_random_line(rng, 3 * i - 500) for i in range(700)]
    return {
        "projects": [
            project(1),
            project(2),
            project(10),
            project(-3),
            {"project_id": 31, "project_name": "031 "},
        ],
        "subjects": [
            subject(1),
            *(
                _random_subject(rng, subject_id)
                for subject_id in [LOWEST, HIGHEST, -7, *range(2, 90)]
            ),
        ],
        "samples": [
            _random_sample(rng, sample_id)
            for sample_id in [LOWEST, HIGHEST, *(n**5 for n in range(-100, 600))]
        ],
        "cell_counts": rng.sample(lines, len(lines)),
        "count_files": [upload(i**2, _random_file_content(rng)) for i in range(60)],
        "cohorts": [
            cohort(1),
            cohort(2, page=3),
            cohort(-3, page=0, response="N/A"),
            cohort(4, page=HIGHEST, min_age=LOWEST, max_age=HIGHEST),
            cohort(5, page=LOWEST, min_age=70, max_age=60),
            cohort(
                6, project_names=["prj10", None, "prj1", "prj10", "nowhere"], page=2
            ),
            cohort(7, project_names=[None]),
            cohort(
                8,
                condition="melanoma",
                treatment="miraclib",
                response="yes",
                sample_type="PBMC",
                time_point=0,
            ),
            cohort(9, condition="N/A"),
            cohort(10, sample_type="", min_age=0),
            cohort(11, time_point=7, project_names=["031 ", "prj2"], sex="M"),
        ],
    }


def _choose_with_edge_cases(rng, typical_values, edge_cases, edge_case_rate=0.15):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _random_attributes(rng):
    return {
        "condition": _choose_with_edge_cases(
            rng, ["melanoma"] * 3 + ["healthy"], EDGE_CASE_STRINGS
        ),
        "sex": _choose_with_edge_cases(rng, "MF", EDGE_CASE_STRINGS),
        "treatment": _choose_with_edge_cases(
            rng, ["miraclib"] * 3 + ["none"], EDGE_CASE_STRINGS
        ),
        "response": _choose_with_edge_cases(
            rng, ["yes", "no"] * 3 + [None], EDGE_CASE_STRINGS
        ),
    }


def _random_subject(rng, subject_id):
    age = _choose_with_edge_cases(rng, [50, 60, 61, 79], [None, -1, 49, 80, HIGHEST])
    return subject(
        subject_id,
        project_id=_choose_with_edge_cases(rng, [1, 1, 2, 10], [-3, 31, 7]),
        age=age,
        **_random_attributes(rng),
    )


def _random_counts(rng):
    coarse_counts = [[rng.randint(1, 6) * 40.0 for _ in POPULATIONS] for _ in range(2)]
    return _choose_with_edge_cases(
        rng, [DUPLICATE_COUNTS, *coarse_counts], EDGE_CASE_COUNTS
    )


def _random_sample(rng, sample_id):
    subject_id = _choose_with_edge_cases(
        rng, [1, rng.randint(2, 95), rng.randint(2, 95)], [LOWEST, HIGHEST, -7], 0.05
    )
    time_point = _choose_with_edge_cases(
        rng, [0, 0, 7, 14], [None, -7, 10, 20, HIGHEST]
    )
    return sample(
        sample_id,
        subject_id,
        _random_counts(rng),
        time_point,
        _choose_with_edge_cases(rng, ["PBMC"] * 4 + ["WB"], EDGE_CASE_STRINGS),
    )


def _random_line(rng, src_row, dirt=0.05):
    def random_name(prefix, entity_id):
        template = _choose_with_edge_cases(
            rng, ["{0}" + str(entity_id)], EDGE_CASE_NAMES, dirt
        )
        return template and template.format(prefix)

    received_at = BASE_TIMESTAMP + dt.timedelta(hours=12 * rng.randint(0, 40))
    delay = _choose_with_edge_cases(
        rng,
        [dt.timedelta(0)],
        [None, *(dt.timedelta(hours=168, microseconds=n) for n in (0, 1))],
    )
    return line(
        src_row,
        delivery_id=rng.randint(1, 9),
        received_at=received_at,
        measured_at=None if delay is None else received_at - delay,
        project=random_name("prj", rng.choice([1, 1, 2, 7, 40])),
        subject=random_name(
            "sbj", rng.choice([1, rng.randint(80, 110), rng.randint(80, 110)])
        ),
        sample=random_name(
            "sample", _choose_with_edge_cases(rng, range(900), [5000], 0.3)
        ),
        age=_choose_with_edge_cases(
            rng, ["60", "60.0", "61"], EDGE_CASE_INTEGERS, 2 * dirt
        ),
        sample_type=_choose_with_edge_cases(rng, ["PBMC"], ["WB", *EDGE_CASE_STRINGS]),
        note=rng.choice(EDGE_CASE_STRINGS),
        **{
            TIME: _choose_with_edge_cases(
                rng, ["0", "7", "14"], EDGE_CASE_INTEGERS, 2 * dirt
            )
        },
        **{
            population: _choose_with_edge_cases(rng, [str(n)], EDGE_CASE_NUMBERS, 0.03)
            for population, n in zip(POPULATIONS, _random_counts(rng))
        },
        **_random_attributes(rng),
    )


def _random_file_content(rng):
    columns = rng.sample(
        [*FLAT_COLUMNS, "note"], _choose_with_edge_cases(rng, [16], [14])
    )
    lines = [_random_line(rng, 0, dirt=0.01) for _ in range(rng.choice([0, 1, 5, 20]))]
    csv_text = to_csv_text(
        lines, columns, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    )
    prefix = _choose_with_edge_cases(rng, [""], ["\N{BYTE ORDER MARK}", "\n\r\n"])
    return (
        prefix
        + csv_text
        + _choose_with_edge_cases(rng, [""], ['"open', "," * 20, "\n"])
    )
