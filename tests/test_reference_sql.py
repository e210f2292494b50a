"""Queries compared with their reference SQL (DuckDB) over the sf0.01 tables."""

import pytest

from support import diff
from zipcontours.plans.reference_sql import REFERENCE_SQL


# Projected metres are compared to the millimetre: the two engines' trigonometry differs in
# the last bits, which can straddle a rounding edge at finer precision.
DIGITS = {"project_address_points": 3}


def test_fragments_are_all_expanded():
    for name, sql in REFERENCE_SQL.items():
        for fragment in ("{point_in_zone}", "{zone_tallies}", "{assignment}", "{clusters}", "{project_points}",
                         "{address_rules}", "{crosswalk_sides}"):
            assert fragment not in sql, name
