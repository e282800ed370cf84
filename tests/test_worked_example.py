"""End-to-end example from ten dirty CSV rows to the reports, with hand-computed expected results."""

from __future__ import annotations

import pytest

from cytolake import MISSING, Cohort
from tests.support import collect_sorted_tuples

# These patients and their counts are synthetic test data.
INPUT_CSV = """\
project,subject,condition,age,sex,treatment,response,sample,sample_type,time_from_treatment_start,\
b_cell,cd8_t_cell,cd4_t_cell,nk_cell,monocyte
prj1,sbj001,melanoma,50,M,miraclib,yes,sample001,PBMC,0,100,200,300,150,250
prj1,sbj001,melanoma,50,M,miraclib,yes,sample002,PBMC,7,100,200,320,150,230
prj1,sbj001,melanoma,50,M,miraclib,yes,sample003,PBMC,14,100,200,350,150,200
prj1,sbj002,melanoma,79,F,miraclib,no,sample004,PBMC,0,1,199,200,200,200
prj2,sbj003,melanoma,60,M,miraclib,yes,sample005,PBMC,0,300,200,oops,150,250
prj2,sbj004,melanoma,61,F,none,,sample006,WB,0,0,0,0,0,0
prj2,sbj005,melanoma,80,M,miraclib,yes,sample007,PBMC,0,500,100,100,100,200
prj2,sbj006,healthy,unknown,F,none,N/A,sample008,WB,0,200,200,200,200,200
prj3,sbj001,carcinoma,55,M,comparator,no,sample010,WB,14,50,250,300,150,250
prj1,sbj002,melanoma,79,F,miraclib,no,sample4,PBMC,7,9,9,9,9,9
"""
EXPECTED_INVENTORY = [
    ("frequency_report", 45, 16),
    ("melanoma_box_by_project", 15, 0),
    ("melanoma_box_by_project_time", 25, 0),
    ("melanoma_responder_report", 6, 1),
    ("projects", 3, 0),
    ("samples", 9, 1),
    ("subjects", 6, 3),
]


def test_cohort_rejects_a_bare_string_for_projects():
    with pytest.raises(TypeError):
        Cohort(projects="prj1")
