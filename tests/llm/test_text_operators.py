"""Text operators against plain Python versions, on made-up texts with odd rows among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from snaplake.llm import block_dedup, decontaminate, exchange, format_automata, quality_classifier, quality_rules, secrets, sharding, simhash, source_mix, suffix_dedup, surrogates
from snaplake.llm.given_names import GIVEN, script_of

SCHEMA = "doc_id long, text string, source string, record string, shard string"  # the last two clash with results


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(90)
    texts = [prose(rng.randint(1, 300)) for _ in range(40)]
    texts += [f"{prose(60)} {shared} {prose(i)}" for i in range(6)]
    texts += [texts[0], texts[0], None, "", "  \n\t ", "one", "ab " * 500, "é" * 700, prose(4000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 4 else f"s{i % 5}", "r", "s") for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id here", "s1", None, None), rows[3], rows[3]], SCHEMA).repartition(3).cache()


def _covered(units, width):
    seen = Counter(tuple(u[i : i + width]) for u in units for i in range(len(u) - width + 1))
    for u in units:
        marks = [False] * len(u)
        for i in range(len(u) - width + 1):
            if seen[tuple(u[i : i + width])] > 1:
                marks[i : i + width] = [True] * width
        yield marks


@pytest.mark.parametrize("bucket_bytes", [700, 1 << 20])
def test_repeated_bytes_equal_brute_force(docs, bucket_bytes):
    units = [(r.text or "").encode() for r in docs.collect()]
    expected = Counter(bytes(b for b, gone in zip(u, marks) if not gone) for u, marks in zip(units, _covered(units, 60)))
    found = suffix_dedup.remove_repeated_bytes(docs, width=60, bucket_bytes=bucket_bytes).collect()
    assert Counter(bytes(r.kept) for r in found) == expected


@pytest.mark.parametrize("bucket_bytes", [700, 1 << 20])
def test_repeated_passages_equal_brute_force(docs, bucket_bytes):
    units = [(r.text or "").split() for r in docs.collect()]
    expected = Counter(" ".join(w for w, gone in zip(u, marks) if not gone) for u, marks in zip(units, _covered(units, 11)))
    found = block_dedup.remove_repeated_passages(docs, width=11, bucket_bytes=bucket_bytes).collect()
    assert Counter(r.kept for r in found) == expected


@pytest.fixture
def unordered(spark, docs):
    """The documents in another order each time they are read, as a shuffle between machines may hand them over."""

    def turn(batches):
        rows = pa.Table.from_batches(batches)
        yield from rows.take(np.random.default_rng().permutation(len(rows))).combine_chunks().to_batches()

    spark.conf.set("spark.sql.exchange.reuse", "false")
    yield docs.coalesce(1).mapInArrow(turn, docs.schema)
    spark.conf.unset("spark.sql.exchange.reuse")


def test_repeated_bytes_do_not_depend_on_row_order(docs, unordered):
    found = [sorted(map(repr, suffix_dedup.remove_repeated_bytes(x, width=60).collect())) for x in (docs, unordered)]
    assert found[0] == found[1]


def test_repeated_passages_do_not_depend_on_row_order(docs, unordered):
    found = [sorted(map(repr, block_dedup.remove_repeated_passages(x, width=11).collect())) for x in (docs, unordered)]
    assert found[0] == found[1]


def test_texts_written_to_collide_stay(spark):
    # Two letters in Thue-Morse order: sums of powers modulo 2**64 take this word and its complement for equal.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    rest = " ".join(f"w{i}" for i in range(34))
    rows = [(0, "".join("ab"[b] for b in bits) + " " + rest), (1, "".join("ba"[b] for b in bits) + " " + rest)]
    found = block_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in found} == dict(rows)


def test_broken_text_keeps_its_bytes(spark):
    # Deliberately corrupted text, made up for this test: 0xFF never occurs in UTF-8.
    docs = spark.createDataFrame([(0, bytearray(b"a  \xff b")), (1, bytearray(b"c"))], "doc_id long, text binary").withColumn("text", F.col("text").cast("string"))
    found = block_dedup.remove_repeated_passages(docs).select("doc_id", "n_words", F.col("kept").cast("binary").alias("kept")).collect()
    assert {(r.doc_id, r.n_words, bytes(r.kept)) for r in found} == {(0, 3, b"a \xff b"), (1, 1, b"c")}


def test_markers_spread_over_all_ranges():
    low = np.sort(np.random.default_rng(0).integers(0, 2**50, 200_000, dtype=np.uint64) & exchange.MARKER_BITS)
    dealt = np.sort(exchange.spread(low))
    assert (np.sort(exchange.gather(dealt)) == low).all()
    numbers, cuts = exchange._cuts(dealt, 34)
    assert numbers == list(range(34)) and max(np.diff(cuts)) < 2 * len(low) / 34


def test_repeat_words_equal_brute_force(docs):
    def count(text):
        w = (text or "").split()
        return sum(next(_covered_within(w, 3)))

    rows = docs.select("text", quality_rules.repeat_words(quality_rules.words(F.col("text"))).alias("n")).collect()
    assert all(r.n == count(r.text) for r in rows)


def _covered_within(words, width):
    yield from _covered([words], width)


def test_rules_keep_prose_and_drop_the_rest(spark):
    rng = random.Random(5)
    prose = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) + "."
    rows = [(1, prose), (2, prose.upper()), (3, "go " * 90), (4, None), (5, prose.replace(" ", "*** ")), (6, "short")]
    kept = quality_rules.filter_by_rules(spark.createDataFrame(rows, "words int, text string"))
    assert [tuple(r) for r in kept.collect()] == [(1, prose)]
    assert quality_rules.filter_by_rules(kept.where("false")).isEmpty()


def test_fingerprints_and_groups_equal_brute_force(spark, docs):
    near = [(100 + i, _texts()[41].replace("a", "b", i), "s", None, None) for i in range(8)]
    docs = docs.where("doc_id is not null").union(spark.createDataFrame(near, SCHEMA))
    found = simhash.near_duplicates(docs).select("record.doc_id", "record.text", "fingerprint", "component_id").collect()
    values = np.array([r.fingerprint for r in found], np.int64).view(np.uint64)
    for r, value in zip(found, values):
        words = (r.text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        assert int(value) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = list(range(len(found)))
    for i in range(len(found)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4).tolist():
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    least = {g: min(r.doc_id for r, h in zip(found, group) if h == g) for g in group}
    assert all(r.component_id == least[g] for r, g in zip(found, group))
    assert simhash.keep_one_of_each(docs).count() == len(least)


def test_trie_join_finds_chains_in_dense_clusters():
    rng = np.random.default_rng(1)
    values = np.unique(np.concatenate([rng.integers(0, 2**63, 200, dtype=np.uint64), np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 12, (400, 3), dtype=np.uint64), axis=1)]))
    a, b = simhash.trie_join(np.zeros(len(values), np.int64), values, 4)
    root = {int(v): int(v) for v in values} | dict(zip(a.tolist(), b.tolist()))
    for i, v in enumerate(values):
        for w in values[np.bitwise_count(values ^ v) <= 4]:
            assert root[int(v)] == root[int(w)], i


def test_leaks_equal_brute_force(spark, docs):
    texts = _texts()
    items = [(1, " ".join(texts[41].split()[70:90])), (2, " ".join(texts[54].split()[5:40]).upper()), (3, "not anywhere in these texts at all"), (4, "one"), (5, None), (1, texts[3])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    plain = lambda text: re.sub(r"[\W_]+", " ", (text or "").lower()).split()
    cut = lambda text, n: {" ".join(w[i : i + n]) for w in [plain(text)] for i in range(len(w) - n + 1)}
    expected = {r.doc_id for r in docs.collect() for _, item in items if (n := min(5, len(plain(item)))) and len(cut(item, n) & cut(r.text, n)) >= 0.8 * len(cut(item, n))}
    found = decontaminate.find_items(docs, benchmark).select("record.doc_id").collect()
    assert {r.doc_id for r in found} == expected and len(expected) > 5
    clean = decontaminate.remove_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.where(~F.coalesce("doc_id", F.lit(-1)).isin(list(expected))).count()
    assert decontaminate.remove_leaks(docs, benchmark.where("false")).count() == docs.count()


def test_short_items_and_scripts_without_spaces_are_found(spark):
    texts = {1: "He said: Blue-whale songs!", 2: "blue songs of a whale", 3: "他说今天天气很好，我们去公园。", 4: "今天的天气也很好", 5: "ราคาสินค้าวันนี้", 6: "whale", 7: None, 8: "..."}
    benchmark = spark.createDataFrame([("two", "blue whale"), ("zh", "今天天气很好我们去"), ("none", "?!"), ("th", "สินค้า")], "item_id string, text string")
    found = decontaminate.find_items(spark.createDataFrame(list(texts.items()), "doc_id int, text string"), benchmark)
    assert {(r.record.doc_id, leak.item_id) for r in found.collect() for leak in r.leaks} == {(1, "two"), (3, "zh"), (5, "th")}


def test_full_filter_loses_no_leak(spark, docs, monkeypatch):
    benchmark = docs.where("doc_id < 40").select(F.col("doc_id").alias("item_id"), "text")
    own = lambda: {(r.record.doc_id, x.item_id) for r in decontaminate.find_items(docs, benchmark).collect() for x in r.leaks}
    expected = own()
    monkeypatch.setattr(decontaminate, "FILTER_WORDS", 4)
    assert own() == expected and len(expected) >= 40


def test_shards_are_even_gapless_and_repeatable(docs):
    rows = sharding.shard(docs, shards=4, bucket_bytes=2000).select("record.doc_id", "shard", "slot").collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    again = sharding.shard(docs.repartition(7), shards=4, bucket_bytes=2000).select("record.doc_id", "shard", "slot").collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))
    assert sharding.shard(docs.where("false")).isEmpty()


def test_many_buckets_and_map_columns_shard_too(spark, docs, monkeypatch):
    monkeypatch.setattr(sharding, "GROUP_BUCKETS", 3)
    tagged = docs.withColumn("tags", F.when(F.col("doc_id") > 5, F.create_map(F.lit("n"), F.col("doc_id"))))
    rows = sharding.shard(tagged, shards=3, bucket_bytes=3000).collect()
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) == docs.count()
    assert max(r.slot for r in rows) == -(-len(rows) // 3) - 1
    assert all(r.record.tags == ({"n": r.record.doc_id} if (r.record.doc_id or 0) > 5 else None) for r in rows)


def test_mix_meets_targets(docs):
    rows = source_mix.mix(docs).select("record.source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 2
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        rest = round(own[0].target) % own[0].source_size
        sums = {0}
        for r in own:
            sums |= {x + r.size for x in sums}
        assert sum(r.size * r.copies for r in own) == round(own[0].target) - rest + max(x for x in sums if x <= rest)


def test_budget_is_fitted_exactly_where_lengths_allow():
    counts = {3: 5, 7: 4, 50: 10}
    for budget in (0, 3, 13, 100, 341, 400):
        taken = source_mix.fit_budget(counts, budget)
        assert all(taken[size] <= counts[size] for size in taken)
        best = max(s for s in (3 * a + 7 * b + 50 * c for a in range(6) for b in range(5) for c in range(11)) if s <= budget)
        assert sum(size * n for size, n in taken.items()) == best


def test_patterns_and_learnt_formats_find_secrets(spark):
    # Credentials made up for the test.
    rng = random.Random(8)
    hexes = ["".join(rng.choices("0123456789ABCDEF", k=32)) for _ in range(60)]
    rows = [(i, f'say token = "{x}" here {" ".join("".join(rng.choices("aeinrstlu", k=18)) for _ in range(5))}') for i, x in enumerate(hexes[:40])]
    rows += [(100 + i, f"plain {x} text") for i, x in enumerate(hexes[40:])] + [(200, None), (201, ""), (202, "ſecret=abcdef PASSWD:abcdefg AKIA" + "A1" * 9)]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).select("record.doc_id", "spans").collect()}
    assert all([s.kind for s in found[i]] == ["assign"] for i in range(40))
    assert sum(bool(found[100 + i]) for i in range(20)) >= 18
    assert found[200] == found[201] == [] and [s.kind for s in found[202]] == ["assign", "access"]


def test_formats_are_learnt_from_few_and_rare_examples(spark):
    # Credentials made up for the test.
    rng = random.Random(4)
    draw = lambda n: "aZ5" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n - 3))
    words = lambda: " ".join("".join(rng.choices("aeinrstlu", k=rng.randint(3, 12))) for _ in range(20))
    named = [draw(40) for _ in range(5)] + [draw(9) for _ in range(3)]
    rows = [(i, f"{words()} token={x} {words()}") for i, x in enumerate(named)]
    hidden = {100: ("AWS_SECRET_ACCESS_KEY=", draw(40), " "), 101: ("postgres://user:", draw(9), "@host/table "), 102: ("see ", draw(38), ". ")}
    rows += [(i, "".join(parts) + words()) for i, parts in hidden.items()]
    found = {r.doc_id: [(r.text[x.start : x.end], x.kind) for x in r.spans] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).select("record.*", "spans").collect()}
    assert all(found[i] == [(parts[1], "format")] for i, parts in hidden.items()), found
    assert all([kind for _, kind in found[i]] == ["assign"] for i in range(len(named))), found


def test_automata_prefer_their_own_format():
    rng = random.Random(2)
    rows = format_automata.table(format_automata.infer(["ab-" + "".join(rng.choices("0123456789", k=8)) for _ in range(100)]))
    assert format_automata.likelihood(rows, "ab-12345678") > format_automata.likelihood(rows, "abcdefghijk") + 20


def test_surrogates_are_distinct_stable_and_of_the_same_kind(spark):
    # Addresses and numbers made up for the test.
    people = [f"user{i}@mail.example.com" for i in range(30)]
    rows = [(i, f"Write to {p}, call +1 (212) 555-{1000 + i} or 10.0.0.{i}. Mrs. Smith and {p} agree.", "x") for i, p in enumerate(people)]
    frame = spark.createDataFrame([*rows, (90, None, "x"), (91, "", "x"), (None, people[0], "x")], "doc_id long, text string, clean string")
    found = {r.doc_id: r for r in surrogates.replace_entities(frame, "key").select("record.doc_id", "clean", "entities").collect()}
    new = [surrogates.find_entities(found[i].clean) for i in range(30)]
    assert all([x["kind"] for x in e] == ["email", "phone", "ip", "her", "email"] and e[0]["value"] == e[4]["value"] for e in new)
    assert len({e[0]["value"] for e in new}) == 30 and not {e[0]["value"] for e in new} & set(people)
    assert len({e[3]["value"] for e in new}) == 1 and found[None].clean == new[0][0]["value"]
    assert found[90].clean is None and found[91].clean == ""


def test_whole_names_and_their_later_mentions_are_found():
    # People and numbers made up for the test.
    names = lambda text: [x["value"] for x in surrogates.find_entities(text)]
    assert names("Mrs. Anna Schmidt left. Schmidt's dog and Anna stayed. SCHMIDT!") == ["Anna", "Schmidt", "Schmidt", "Anna", "Schmidt"]
    assert names("Mrs. Smith-Jones and Mr. J. van der Berg met. The end.") == ["Smith", "Jones", "J", "Berg"]
    assert names("Mr. and Mrs. O'Neil, Frau Dr. Weiß") == ["O'Neil", "Weiß"]
    assert names("write to Mr. Smith, Smith@mail.example.com") == ["Smith", "Smith@mail.example.com"]
    phones = ["(212) 555-0100", "212-555-0100", "030 1234567", "01 23 45 67 89", "020 7946 0958", "8 (495) 123-45-67", "+49 30 12345678", "+33 1 23 45 67 89", "612 345 678"]
    for phone in phones:
        assert names(f"call {phone}, or not") == [phone], phone
        assert [x["kind"] for x in surrogates.find_entities(surrogates.surrogate("phone", phone, "key", 0))] == ["phone"], phone
    assert names("on 01-02-2024 12:30, 2024-01-02, 1,234,567.89 or 3.14159265358, 10 000 000") == []


def test_later_mentions_get_the_same_surrogate(spark):
    # A person made up for the test.
    row = surrogates.replace_entities(spark.createDataFrame([("Mrs. Anna Schmidt left. SCHMIDT and Anna.",)], "text string"), "key").first()
    words = re.findall(r"\w+", row.clean)
    assert words[1] == words[6] and words[2].upper() == words[4] and not {"Anna", "Schmidt", "SCHMIDT"} & set(words)


def test_surrogate_names_keep_gender_and_script():
    # Names made up for the test.
    for script, gender, name in [("LATIN", "her", "Ingrid"), ("LATIN", "him", "J"), ("GREEK", "him", "Αλέξης"), ("CYRILLIC", "her", "Юлия"), ("ARABIC", "him", "سعيد"), ("HEBREW", "her", "דינה")]:
        made = [surrogates.surrogate(f"{gender} given", name, "key", attempt) for attempt in range(9)]
        assert all(x.lower().endswith(tuple(y.lower() for y in GIVEN[script, gender])) for x in made) and len(set(made)) == 9
    for name in ("Schmidt", "Παππάς", "გელაშვილი", "Պետրոսյան", "शर्मा", "山田", "김", "สมชาย"):
        made = surrogates.surrogate("him", name, "key", 0)
        assert {script_of(x) for x in made} == {script_of(name[0])} and made != name
    assert surrogates.surrogate("her", "Петрова", "key", 4).endswith("ова")
    assert [x["kind"] for x in surrogates.find_entities("Mrs. Eva-Lena Berg-Holm and Mr. Holm")] == ["her given", "her given", "her", "her", "her"]


def test_surrogates_outlast_formats_with_few_values(spark):
    # Names and addresses made up for the test: every two-letter name, and most addresses of four single digits.
    names = [("her", a + b) for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "abcdefghijklmnopqrstuvwxyz"]
    addresses = [("ip", ".".join(f"{i:04}")) for i in range(7000)]
    made = surrogates.draw_surrogates(spark.createDataFrame(names + addresses, "kind string, value string"), "key").collect()
    assert len(made) == len({r.surrogate for r in made}) == len(names + addresses)
    assert not {r.surrogate for r in made} & {value for _, value in names + addresses}
    assert not [r for r in made if r.surrogate.startswith(f"{r.value}-")]
    assert all(x["kind"] == "ip" for r in made if r.kind == "ip" for x in surrogates.find_entities(r.surrogate))


def test_classifier_agrees_with_held_out_labels(spark, mid_dir):
    scores = quality_classifier.quality_scores(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    counts = {(r.quality, r.kept): r["count"] for r in scores.join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert counts.get((1, True), 0) >= 0.9 * (counts.get((1, True), 0) + counts.get((1, False), 0))
    assert counts.get((0, False), 0) >= 0.5 * (counts.get((0, True), 0) + counts.get((0, False), 0))


def test_classifier_rejects_each_kind_of_junk(spark, mid_dir):
    scores = quality_classifier.quality_scores(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality = 0"), "doc_id")
    kinds = {}
    for r in scores.join(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text"), "doc_id").collect():
        capitals = sum(c.isupper() for c in r.text) > 0.5 * sum(c.isalpha() for c in r.text)
        symbols = sum(c in "#*$%&|<>" for c in r.text) > 0.3 * len(r.text.split())
        kinds.setdefault("capitals" if capitals else "symbols" if symbols else "repeats", []).append(r.kept)
    assert len(kinds) == 3 and all(kept.count(False) >= 0.8 * len(kept) for kept in kinds.values()), kinds


def test_surrogate_key_is_set_by_the_session_or_drawn(spark, tmp_path):
    # Made up for the test.
    spark.createDataFrame([(1, "Write to anna.schmidt@example.org today.")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    own = lambda: surrogates.pseudonymised_documents(spark, str(tmp_path)).first().text
    assert own() != own()
    spark.conf.set(surrogates.KEY_CONF, "made-up key")
    try:
        assert own() == own()
    finally:
        spark.conf.unset(surrogates.KEY_CONF)
