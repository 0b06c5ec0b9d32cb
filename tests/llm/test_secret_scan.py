"""The combined automaton against one regular expression after the other. All credentials are made up."""

import random
import re

from hubsat.llm.secret_scan import BASE_RULES, FORMAT_RULES, Automaton, scan_secrets

PARTS = ["password", "TOKEN", "api_key", "ApiKey", "secret", "=", ":", " ", "'", '"', "AKIA", "A", "F0", "ab3", "deadbeef", "0123456789abcdef", "é", "\n", "xyz", "ſecret", "-", "😀"]


def one_by_one(text, rules):
    data, found = (text or "").encode(), []
    for number, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, data):
            if len(match[rule.group]) >= rule.min_length:
                found.append((len(data[: match.start()].decode()), number, len(data[: match.end()].decode())))
    return [(rules[n].kind, a, b) for a, n, b in sorted(found)]


def test_matches_single_expressions_on_random_texts():
    draw = random.Random(5)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.choice([0, 5, 40, 300]))) for _ in range(800)]
    texts += [None, "", "a" * 5000, "0" * 5000, "token=" + "x" * 5000, "token=token: abcdefgh"]
    for rules in (BASE_RULES, BASE_RULES + FORMAT_RULES):
        found = [[(s["kind"], s["start"], s["end"]) for s in spans] for spans in Automaton(rules).spans(texts)]
        assert found == [one_by_one(t, rules) for t in texts]


def test_scan_keeps_rows_and_replaces_a_clashing_column(make_docs):
    docs = make_docs(["my password = hunter22", None, "", "my password = hunter22"]).withColumnRenamed("lang", "secrets")
    rows = sorted(scan_secrets(docs).collect())
    assert [[tuple(s) for s in r.secrets] for r in rows] == [[("assign", 3, 22)], [], [], [("assign", 3, 22)]]
    assert scan_secrets(docs.limit(0)).count() == 0
