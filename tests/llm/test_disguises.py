"""Disguised personal data, all made up for the test, is found where it stands in the source."""

import pytest

from shelfspark.llm.personal_data import KINDS, find_personal_data

LONG_NAME = " dot ".join(["abcdefghij"] * 40)


@pytest.mark.parametrize("kind, written", [
    ("email", "ann dot maria dot van dot der dot berg at mail dot com"),
    ("email", f"{LONG_NAME} at mail dot com"),
    ("email", "ann (dot)          maria ( dot ) berg (at) mail.com"),
    ("email", "𝐣𝐨@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐜𝐨𝐦"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jo​@exam​ple.com"),
    ("email", "jo⁠ at example dot com"),
    ("email", "jo_at_example_dot_com"),
    ("phone", "+1 555 O1O 9999"),
    ("phone", "plus one five five five oh one oh nine nine nine nine"),
])
def test_disguises_are_found(kind, written):
    text = f"é, mail: {written}, thanks"
    found = [(KINDS[k], text[a:b]) for a, k, b, plain in find_personal_data(text) if not plain]
    assert found == [(kind, written)]


@pytest.mark.parametrize("text", ["look_at_file.name", "oh one more thing at noon. ok", "O2 and CO2 at 20 degrees", "zero​width"])
def test_plain_words_are_no_disguise(text):
    assert find_personal_data(text) == []
