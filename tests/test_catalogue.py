"""Satellite header normalization, orbit summaries and the launch quarantine split."""

from liftoff.functions.text import normalize_header


def test_normalize_header_examples():
    assert normalize_header("Launch Mass (kg.)") == "Launch_Mass_kg"
    assert normalize_header(" Class of Orbit ") == "Class_of_Orbit"
    assert normalize_header("Country/Org of UN Registry") == "Country/Org_of_UN_Registry"
    assert normalize_header("Name of Satellite, Alternate Names") == "Name_of_Satellite,_Alternate_Names"
    assert normalize_header("plain_name") == "plain_name"
