"""The linear-time grammar accepts the same lines with the same fields as the plain pattern.

Lines are generated at random from pieces that stress the request part:
quotes inside tokens, missing or extra protocol tokens, tabs, digits and sizes
of '-'.  Python's ``re`` with ASCII classes runs the plain pattern as the
oracle (its ``\\s``, ``\\w`` and ``\\d`` match Java's defaults).
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.operators.ingest import FIELDS, extract_log_fields

PLAIN = re.compile(r'^(\S+) \S+ \S+ \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*\S*" (\d{3}) (\d+)', re.ASCII)

TOKEN = st.text(alphabet='ab/?=%"-1', min_size=1, max_size=6)
GAP = st.sampled_from([" ", " ", " ", "  ", "\t", ""])
TIME = st.sampled_from(["[05/Mar/2024:10:30:45 +0000]", "[05/Mar/2024:10:30:45 +0000]",
                        "[05/Mar/2024:10:30:45\t-0500]", "[05/Mar/2024:10:30:45]", "[x +1234]"])
STATUS = st.sampled_from(["200", "200", "404", "2000", "999"])
SIZE = st.sampled_from(["512", "512", "0", "-", "12abc", "99999999999999999999"])


@st.composite
def lines(draw):
    # Made-up lines for the test, many deliberately malformed.
    request = draw(TOKEN) + " " + draw(TOKEN)
    for _ in range(draw(st.integers(0, 2))):
        request += draw(GAP) + draw(TOKEN)
    tail = draw(st.sampled_from(["", "", ' "ref" "agent"', " x", '"']))
    return (f"{draw(st.sampled_from(['10.0.0.1', '10.0.0.1', 'h', '']))} - - {draw(TIME)} \"{request}\" "
            f"{draw(STATUS)} {draw(SIZE)}{tail}")


def _expected(line: str):
    m = PLAIN.match(line)
    if m is None:
        return ("", "", "", "", None, None)
    ip, ts, method, url, status, size = m.groups()
    size_value = int(size) if int(size) < 2 ** 63 else None
    return (ip, ts, method, url, int(status), size_value)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=50, max_size=50))
def test_fast_grammar_equals_plain_pattern(spark, batch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "i long, value string")
    got = {r["i"]: tuple(r[f] for f in FIELDS) for r in extract_log_fields(df).collect()}
    for i, line in enumerate(batch):
        assert got[i] == _expected(line), line
