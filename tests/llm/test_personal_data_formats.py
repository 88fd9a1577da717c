"""Fixed formats against their plain patterns, and texts with very long runs. All data is made up."""

from __future__ import annotations

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from terrapulse.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
IDENTIFIER = re.compile(r"(?=\S*[0-9])[\w@#./+-]{4,}\w")


@settings(max_examples=2000, deadline=None)
@given(st.text(alphabet="aZ019.@_%+- (é", max_size=40))
def test_formats_equal_their_plain_patterns(text):
    found = personal_data.formatted(text)
    assert [(s, e) for s, e, k in found if k == "email"] == [m.span() for m in EMAIL.finditer(text)]
    assert [(s, e) for s, e, k in found if k == "ip"] == [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for at, _, identifier in personal_data.marked(text, []):
        word = re.compile(r"\S+").match(text, at)
        plain = IDENTIFIER.search(word[0])
        assert (identifier and identifier[:2]) == (plain and (at + plain.start(), at + plain.end()))


def test_long_runs_take_seconds():
    begun = time.monotonic()
    many = 1_000_000
    for text, want in (
        ("9" * 5_000 + ".1.1.1", []), ("0" * 5_000 + "9.1.1.1", ["ip"]), ("9" * many, []), ("999." * many, []), ("a" * many, []), ("a" * many + "@b.org", ["email"]),
        ("@" + "a" * many, []), ("(" * many + "1", []), ("-" * many + "1", []), ("@a.b " * 100_000, []), ("+1" + "(" * many, []),
    ):
        found = personal_data.formatted(text)
        assert [k for *_, k in found if k in ("email", "ip")] == want
        list(personal_data.marked(text, found))
    assert time.monotonic() - begun < 60
