"""The report on credentials against a plain scan, and what reaches the learner. All credentials are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from snaplake.llm import secrets

NAMES = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in name) for name in ("password", "passwd", "secret", "token", "api_?key"))
PLAIN = {
    "assign": (rf"({NAMES})[\"']?[ ]*[:=][ ]*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def _texts() -> list[str | None]:
    rng = random.Random(11)
    draw = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    parts = [
        lambda: rng.choice(["password", "PassWd", "SECRET", "token", "api_key", "ApiKey", "apikey"]) + rng.choice(['": "', " = ", "=", ":", "\t=", " "]) + draw("abcXYZ019+/_.=-", 3, 12),
        lambda: "AKIA" + draw("ABC123", 14, 18), lambda: draw("0123456789abcdef", 20, 28), lambda: draw("aeiou é😀ſK", 1, 9), lambda: "\n",
    ]
    return [rng.choice(["", " "]).join(rng.choice(parts)() for _ in range(rng.randint(0, 30))) for _ in range(300)] + [None, "", "x " * 50_000 + "token=abcdef123"]


def test_report_matches_a_plain_scan(spark, tmp_path):
    texts = _texts()
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in secrets.secret_report(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, (pattern, good)) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text or "") if good(m))
        listed = [f"{kind}:{a}:{b}" for a, _, b, kind in spans]
        own = found[i]
        assert (own.n_assign, own.n_access, own.n_hex) == tuple(sum(x[3] == kind for x in spans) for kind in PLAIN)
        assert own.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [x for x in own.spans.split(",") if x and not x.startswith("format")] == listed


def test_rare_formats_stay_off_the_learner(spark, monkeypatch):
    rng = random.Random(2)
    values = ["".join(rng.choices("bcdfgh2345", k=12)) + "z9" for _ in range(60)] + ["A-1-b-2-C-3"]
    docs = spark.createDataFrame([(f"token={x}",) for x in values], "text string")
    learnt = []
    monkeypatch.setattr(secrets, "infer_counted", lambda counts, infer=secrets.infer_counted: learnt.append(dict(counts)) or infer(counts))
    secrets.learn_formats(docs, "text", rarest=1000)
    assert sum(learnt[0].values()) == 61
    learnt.clear()
    secrets.learn_formats(docs, "text", rarest=10)
    assert sum(learnt[0].values()) == 60
