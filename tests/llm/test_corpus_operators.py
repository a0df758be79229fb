"""Corpus operators on small made-up rows: brute-force results, exact round trips and odd rows."""

import hashlib
import math
import random
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (
    components, context_tree, decontamination, exact_copies, language, likelihood, mixing, quality, repeated_lines, simhash, surrogates, urls,
)
from ledgerlens.llm.entities import find_entities, surrogate
from ledgerlens.llm.phrase_index import PhraseIndex

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, __x int"
WORDS = "the of and river stone über green walk café night 42 sun".split()


def _frame(spark, texts, first=0):
    rows = [(i + first, t, "en", f"s{i % 3}" if i % 4 else None, None, "own", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(60)]
    made[10] = made[11] = made[12] = " ".join(rng.choices(WORDS, k=40))
    made[13] = made[10] + " extra"
    return made + [None, "", " \n ", "WORD", "long " * 50_000, None, ""]


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    for size in (2, 5, 40):
        text = np.concatenate([rng.integers(0, size, 300), np.tile([1, 1, 1], 20), [0]])
        index = PhraseIndex(text, size)
        phrases = np.array([[-1, *p] if len(p) == 2 else p for p in [text[i : i + 2 + i % 2] for i in range(290)] if 0 not in p])
        found, low, high = index.search(phrases)
        assert found.tolist() == list(range(len(phrases)))
        for q, a, b in zip(found, low, high):
            phrase = [x for x in phrases[q] if x >= 0]
            expected = [i for i in range(len(text)) if text[i : i + len(phrase)].tolist() == phrase]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == expected


@pytest.mark.parametrize("block_chars", [1, 1 << 20])
def test_test_passages_match_brute_force(spark, texts, block_chars):
    items = [(1, " ".join(texts[0].split()[:20])), (2, texts[10].upper()), (2, "river"), (3, None), (4, "..."), (None, "walk café")]
    found = decontamination.find_test_passages(
        _frame(spark, texts), spark.createDataFrame(items, "item_id int, text string"), window=5, block_chars=block_chars, into="spans"
    )
    assert found.columns.count("spans") == 1
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for name, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 4) if words else 0):
            phrases.setdefault(tuple(words[k : k + 5]), set()).add("" if name is None else str(name))
    rows = found.withColumn("cut", decontamination.without_passages(passages="spans")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, hit, names = split(row.text), set(), set()
        for k in range(len(words)):
            for n in range(1, 6):
                if k + n <= len(words) and tuple(words[k : k + n]) in phrases:
                    hit.update(range(k, k + n))
                    names |= phrases[tuple(words[k : k + n])]
        assert row.spans.n_words == len(words) and row.spans["items"] == sorted(names)
        assert {w for s in row.spans.spans for w in range(s["first"], s["last"] + 1)} == hit
        assert split(row.cut) == [w for k, w in enumerate(words) if k not in hit]


def test_exact_copies(spark, texts):
    docs = _frame(spark, texts).union(_frame(spark, [texts[10]], 10))  # a repeated row
    report = exact_copies.copy_report(docs, filter_bits=1 << 10).collect()
    groups = {}
    for i, t in [*enumerate(texts), (10, texts[10])]:
        groups.setdefault(hashlib.sha256((t or "").encode()).hexdigest(), []).append(i)
    assert len(report) == len(texts) + 1
    assert all((r.keep_id, r.group_size) == (max(groups[r.text_sha256]), len(groups[r.text_sha256])) for r in report)
    kept = exact_copies.without_copies(docs, filter_bits=1 << 10)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values())) == sorted(r.doc_id for r in report if r.kept)
    assert exact_copies.copy_report(docs.limit(0)).count() == 0
    by_default = exact_copies.copy_report(docs).collect()
    assert sorted(by_default, key=repr) == sorted(report, key=repr)


def test_copies_of_few_and_of_many_rows(spark):
    # 5000 rows: one text with 1500 copies, 1000 texts with two, and 1500 of their own
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 1500, "same").when(F.col("id") < 3500, F.concat(F.lit("pair "), F.col("id") % 1000)).otherwise(F.col("id").cast("string")).alias("text"),
    )
    report = exact_copies.copy_report(docs)
    sizes = {r.group_size: (r["count"], r.kept) for r in report.groupBy("group_size").agg(F.count("*").alias("count"), F.sum(F.col("kept").cast("int")).alias("kept")).collect()}
    assert sizes == {1500: (1500, 1), 2: (2000, 1000), 1: (1500, 1500)}


def test_filter_grows_with_the_table(spark):
    docs = spark.range(2_000_000).select(F.col("id").cast("string").alias("text"))
    passing = exact_copies.mark_possible_copies(docs).filter("possible_copy").count() / 2_000_000
    assert passing < 1.1 * (1 - math.exp(-2 / 16)) ** 2  # both bits of a text are hit by others
    assert exact_copies.filter_size(0) == 1 << 16 and exact_copies.filter_size(10**12) == 1 << 27


def test_similar_fingerprints_link_all_pairs(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for base in list(prints)[:3]:  # crowds that share halves
        prints |= {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    root = {p: p for p in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    for crowd in (3, 1000):
        got = components.components(simhash.similar_fingerprints(frame, crowd), "a", "b").collect()
        assert len(got) == len({r.node for r in got})
        expected = {p: find(p) for p in signed if sum(find(q) == find(p) for q in signed) > 1}
        assert {r.node: r.root for r in got} == expected


def test_near_duplicates_of_odd_texts(spark, texts):
    groups = {r.doc_id: r for r in simhash.near_duplicate_groups(_frame(spark, texts)).collect()}
    assert len(groups) == len(texts)
    assert groups[12].component_id == groups[10].component_id and groups[60].fingerprint == 0 == groups[62].fingerprint
    assert groups[66].component_id == 60
    assert simhash.without_near_duplicates(_frame(spark, texts)).filter("doc_id in (11, 12, 61)").count() == 0


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_lines(spark, batches):
    rng = random.Random(2)
    lines = ["A shared line here", "a shared LINE here ", "short", "über zehn Zeichen", "", "another long line", *map(str, range(10**9, 10**9 + 30))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(50)] + [None, ""]
    got = {r.doc_id: r.out for r in repeated_lines.drop_repeated_lines(_frame(spark, texts), batches=batches, into="out").collect()}
    owner = {}
    for i, text in enumerate(texts):
        own, left = (text or "").split("\n"), []
        for line in own:
            key = line.strip().lower()
            if len(key) < 10 or owner.setdefault(key, i) == i:
                left.append(line)
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept) == (len(own), len(own) - len(left), "\n".join(left))


def test_source_targets_and_mix(spark):
    sources = spark.createDataFrame([("a", 100, 5.0), ("b", 1000, 2.0), ("c", 10, 1.0)], "source string, size bigint, weight double")
    targets = {r.source: r.target for r in mixing.fill_targets(sources, 900.0, 2.0).collect()}
    assert targets == {"a": 200.0, "b": 680.0, "c": 20.0}
    docs = _frame(spark, ["w " * (i % 9) for i in range(400)])
    first, again = (sorted(mixing.mix_sources(docs).select("doc_id", "mix").collect()) for _ in range(2))
    assert first == again and len(first) == 400 and {r.mix["copies"] for r in first} <= {0, 1, 2}
    for target in {r.mix.target for r in first}:
        taken = sum(r.mix["copies"] * r.mix.size for r in first if r.mix.target == target)
        assert abs(taken - target) <= 8
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_learns_a_mark(spark):
    good = [" ".join(random.Random(i).choices(WORDS, k=30)) for i in range(300)]
    docs = _frame(spark, [g if i % 3 else g.replace(" ", " ## ") for i, g in enumerate(good)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    vectors = quality.word_vectors(docs)
    scored = quality.score_quality(docs, vectors, quality.fit_quality(docs, labels, vectors)).collect()
    unseen = [r for r in scored if 200 <= r.doc_id < 300]
    assert sum((r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in unseen) >= 98
    assert all(0 <= r.quality_score <= 1 for r in scored) and len(scored) == 302
    assert quality.fit_quality(docs, labels.limit(0), vectors).probabilities(np.zeros((1, quality.SIZE + quality.GAPS))) == [0.5]


def test_language_backs_off_to_letters(spark):
    rows = [(i, f"the water and the weather {i % 7}", "en") for i in range(40)] + [(i + 40, f"das wasser und das wetter {i % 7}", "de") for i in range(40)]
    model = language.fit_languages(spark.createDataFrame([*rows, (99, None, "en"), (98, "x", None)], "doc_id bigint, text string, lang string"))
    asked = ["The WATER", "das Wasser", "wasserwetter", "weatherthe", "12 !", None, ""]
    got = {r.doc_id: r.language for r in language.predict_language(_frame(spark, asked), model).collect()}
    assert [got[i].lang for i in range(7)] == ["en", "de", "de", "en", "und", "und", "und"]
    none = language.fit_languages(_frame(spark, asked).limit(0))
    assert {r.language.lang for r in language.predict_language(_frame(spark, asked), none).collect()} == {"und"}


def test_likelihood_sums_to_one_and_prefers_seen_texts(spark, texts):
    docs = _frame(spark, [*texts, texts[12][::-1]])
    # Every byte after an unknown context, one of which only the end is known, and a well-known one.
    contexts = [int.from_bytes(c[::-1]) << 8 for c in (b"\1\2\3\4\5\6", b"\1\2\3 ri", b" river")]
    grams, n = likelihood._distinct_grams(pa.array(texts), pa.array([True] * len(texts)))
    grams, n = likelihood._summed(np.append(grams, [c + b for c in contexts for b in range(256)]), np.append(n, [0] * 768))
    logs = context_tree.log_probabilities(grams, n, context_tree.top_mixtures(context_tree.part_totals(grams, n)))
    for context in contexts:
        assert abs((10.0 ** logs[grams >> 8 == context >> 8]).sum() - 1) < 1e-9
    scored = {r.doc_id: r for r in likelihood.score_texts(docs, F.col("doc_id") % 2 == 0, common_words=3).collect()}
    assert len(scored) == len(texts) + 1
    training = [(t or "").split() + [None] for i, t in enumerate(texts) if i % 2 == 0]
    seen, total = {w for t in training for w in t}, sum(map(len, training))
    for i, text in enumerate(texts):
        tokens = (text or "").lower().split() + [None]
        row = scored[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in seen for w in tokens), total)
    assert scored[12].score > scored[len(texts)].score


def test_likelihood_knows_every_context(spark):
    rng = random.Random(8)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000))  # nearly as many contexts of four bytes and more
    docs = _frame(spark, [text] * 10 + [text[50_000:60_000], text[::-1]])
    scores = {r.doc_id: r.log10_probability for r in likelihood.with_log_probability(docs, F.col("doc_id") < 10).collect()}
    assert scores[0] / len(text) > -0.2 and scores[10] / 10_000 > -0.2 and scores[11] / len(text) < -1.4


def test_likelihood_matches_plain_context_tree(spark):
    texts = ["abracadabra", "abra cab", "bard", "cad\u00e9 abra"]
    scores = {r.doc_id: r.log10_probability for r in likelihood.with_log_probability(_frame(spark, texts), F.col("doc_id") < 2).collect()}
    places = [[(b[i : i + 6], b[i + 6]) for i in range(len(b) - 6)] for b in (b"\n" * 6 + t.encode() + b"\n" for t in texts)]
    learnt = [p for own in places[:2] for p in own]

    def bits(context, step, start):
        return [b >> (7 - step) & 1 for c, b in learnt if c.endswith(context) and b >> (8 - step) == start]

    def alone(own):
        out = 1.0
        for i, bit in enumerate(own):
            out *= (own[:i].count(bit) + 0.5) / (i + 1)
        return out

    def children(context, step, start):
        deeper = {c[5 - len(context) :] for c, _ in learnt if c.endswith(context)}
        return math.prod(weighed(c, step, start) for c in deeper)

    def weighed(context, step, start):
        own = alone(bits(context, step, start))
        return own if len(context) == 6 else (own + children(context, step, start)) / 2

    def chance(full, depth, step, start):
        context = full[6 - depth :]
        own = bits(context, step, start)
        estimate = (own.count(1) + 0.5) / (len(own) + 1)
        if depth == 6 or not bits(full[5 - depth :], step, start):
            return estimate
        a, b = alone(own), children(context, step, start)
        return (a * estimate + b * chance(full, depth + 1, step, start)) / (a + b)

    for i, own in enumerate(places):
        expected = 0
        for context, byte in own:
            for step in range(8):
                one = chance(context, 0, step, byte >> (8 - step))
                expected += math.log10(one if byte >> (7 - step) & 1 else 1 - one)
        assert abs(scores[i] - expected) < 1e-4


# People, numbers and keys below are made up for the test.
def test_surrogates_keep_form_and_identity(spark):
    texts = [
        "Mr John Smith (john.smith@corp.example) called +1 (212) 555-0199.", "Mail john.smith@corp.example or Frau Müller!",
        "Card 4111 1111 1111 1111 at 10.0.0.1", "password=ab12cd34ef56", "Nothing here.", None, "", "Anna met Mary and John",
    ]
    got = {r.doc_id: r for r in surrogates.with_surrogates(_frame(spark, texts), b"key").collect()}
    for i, text in enumerate(texts):
        before, after = find_entities(text or ""), find_entities(got[i].text or "")
        assert got[i].n_replaced == len(before) and [e.kind for e in before] == [e.kind for e in after]
        assert not {e.value for e in before} & {e.value for e in after}
    assert [got[i].text for i in (4, 5, 6)] == texts[4:7]
    assert find_entities(got[0].text)[2].value in got[1].text
    phones = {surrogate(b"k", "phone", f"555 {n:03} 1234") for n in range(1000)}
    assert len(phones) == 1000


# Keys and numbers are made up for the test.
def test_secrets_and_phones_in_any_spelling():
    value = "9233a8c1d07be45f"
    for line in ('token = "{}"', 'token="{}"', "password: {}", 'api_key = "{}"', "secret={}", '"Password": "{}"'):
        text = line.format(value)
        for own in (text, text.upper()):
            assert [(e.kind, e.value.lower()) for e in find_entities(own)] == [("secret", value)]
    for number in ("+33 6 12 34 56 78", "06 12 34 56 78", "+49 30 1234567", "030 1234567", "+1 (212) 555-0199", "212-555-0199"):
        assert [(e.kind, e.value) for e in find_entities(f"Call {number}, please")] == [("phone", number)]
        assert [e.kind for e in find_entities(surrogate(b"k", "phone", number))] == ["phone"]
    assert find_entities("On 01.02.2024 10:30 and 2024-01-15 we sold 10 000 pieces; the token = tokenizer") == []


# People are made up for the test.
def test_every_mention_of_a_person_is_found():
    def found(text):
        return [(e.kind, e.value) for e in find_entities(text)]

    john = [("given-m", "John"), ("surname", "Smith")]
    assert found("Mr John Smith called. Smith said that John left.") == [*john, *john[::-1]]
    assert found("Then Patricia Brown spoke.") == [("given-f", "Patricia"), ("surname", "Brown")]
    assert found("Dr Torvin Hale")[0] == found("Mr Torvin Hale")[0] == ("given-m", "Torvin")


def test_names_keep_their_script():
    cases = {
        "κ. Γιώργος Παπαδόπουλος": "GREEK", "η Ελένη Νικολάου": "GREEK", "السيد أحمد منصور": "ARABIC", "昨天王伟先生来了,王伟说": "CJK",
        "Dr Վարդան Սարգսյան": "ARMENIAN", "г-жа Анна Петрова": "CYRILLIC", "Wei Zhang and Priya Raman met": "LATIN",
    }
    for text, script in cases.items():
        people = find_entities(text)
        assert len(people) >= 2 and all(unicodedata.name(e.value[0]).startswith(script) for e in people)
        for e in people:
            for attempt in (0, 5):
                made = surrogate(b"k", e.kind, e.value, attempt)
                assert all(unicodedata.name(c).startswith(script) for c in made if c != "-")
    assert [e.value for e in find_entities("昨天王伟先生来了,王伟说")] == ["王伟", "王伟"]


def test_verbs_are_no_names():
    assert find_entities("Mark the date. Then mark it.") == []
    assert [e.value for e in find_entities("Mark the date, Mark Brown said. Mark left.")] == ["Mark", "Brown", "Mark"]


# Account and social security numbers are made up for the test.
def test_account_and_social_security_numbers():
    for value in ("GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606"):
        assert [(e.kind, e.value) for e in find_entities(f"Pay to {value}, please")] == [("iban", value)]
        made = surrogate(b"k", "iban", value)
        assert made != value and [(e.kind, e.value) for e in find_entities(made)] == [("iban", made)]
    assert [e.kind for e in find_entities("GB83 WEST 1234 5698 7654 32")] != ["iban"]
    assert [(e.kind, e.value) for e in find_entities("SSN 123-45-6789.")] == [("ssn", "123-45-6789")]
    assert re.fullmatch(r"1\d\d-\d\d-\d{4}", surrogate(b"k", "ssn", "123-45-6789"))


def test_urls(spark):
    pages = [
        "http://a.Example.ORG/es/1", "http://x.org", "https://x.org/a?b", "ftp://m.com/de/x#y", "nonsense", None, "http://com/fr/", "http://b.net/de/1",
        "http://example.org/en/12",
    ]
    frame = spark.createDataFrame([(i, u, "old") for i, u in enumerate(pages)], "page_id int, url string, host string")
    known = spark.createDataFrame([(f"http://s{i}.net/{p}/{i}", v) for i in range(40) for p, v in (("de", "block"), ("fr", "allow"))], "url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(frame, known).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1][:3] == ("x.org", "", None) and got[2] == ("x.org", "/a", "org/", "allow")
    assert got[3][2:] == ("com/de/", "block") and got[4][:3] == ("", "", None) == got[5][:3]
    assert got[6][2:] == ("com/fr/", "allow") and got[7][2:] == (None, "block") and got[8][2] == "example.org/en/1"
    assert urls.judge_urls(frame, known.limit(0)).filter("rule IS NULL AND verdict != 'allow'").count() == 0
