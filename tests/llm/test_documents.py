"""Document operators against plain versions of what they compute, on small made-up texts."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import queries
from quarry.llm.bpe import decode, encode
from quarry.llm.language import UNKNOWN, identify_languages, learn_languages, text_vector
from quarry.llm.packing import LENGTHS, best_fit, pack_documents
from quarry.llm.quality import judge_quality
from quarry.llm.secrets import RULES, Rule, find_secrets, trigram_query
from quarry.llm.simhash import near_duplicates
from quarry.llm.substrings import remove_repeats

SHAPE = "doc_id long, text string, id string, carried int, `a.b` string"


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: passages shared by some, near and exact copies, odd and missing texts."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["éa", "漢字", "x.", "THE"]
    passage = " ".join(draw.choice(words) for _ in range(20))
    texts: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (None, f"{passage} after"), (None, None)]
    for i in range(4, 60):
        own = [draw.choice(words) for _ in range(draw.randrange(5, 90))]
        if i % 3 == 0:
            own[3:3] = [passage]
        texts.append((i, "".join(w + draw.choice([" ", "  ", "\n", "  ", "\r\n"]) for w in own)))
    copied = texts[20][1]
    texts += [(70, copied), (71, copied), (72, f"{copied} end"), (71, copied), (73, "long " * 30_000), (74, passage)]
    draw.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"id{n}", n, "dot") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SHAPE).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SHAPE)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_equal_a_plain_search(docs, texts, nothing):
    first: dict[tuple, int] = {}
    for i, text in texts:
        words = _words(text)
        for k in range(len(words) - 12):
            if i is not None:
                first[tuple(words[k : k + 13])] = min(i, first.get(tuple(words[k : k + 13]), i))
    want = {}
    for n, (i, text) in enumerate(texts):
        words = _words(text)
        gone = set()
        for k in range(len(words) - 12):
            if i is not None and first[tuple(words[k : k + 13])] < i:
                gone |= set(range(k, k + 13))
        want[n] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    found = remove_repeats(docs, cells=12)  # so small a sketch lets strangers through to the exact pass
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    rows = found.collect()
    assert {r["carried"]: (r["n_words"], r["n_removed"], _words(r["text"])) for r in rows} == want
    assert len(rows) == len(texts) and sum(r["n_removed"] for r in rows) > 100
    assert {r["text"] for r in rows if r["n_removed"] == 0} <= {t for _, t in texts}
    assert remove_repeats(nothing, cells=12).count() == 0


def test_near_duplicates_equal_all_pairs(docs, texts, nothing):
    def plain(text: str | None) -> int:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [(i, plain(t)) for i, t in texts]
    group = list(range(len(marks)))
    for _ in marks:
        group = [min(group[b] for b, (_, y) in enumerate(marks) if (x ^ y).bit_count() <= 2) for _, x in marks]
    smallest = {g: min((i for (i, _), h in zip(marks, group, strict=True) if g == h and i is not None), default=None) for g in group}
    want = sorted((str(i), f"{m:016x}", smallest[g]) for (i, m), g in zip(marks, group, strict=True))
    assert sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()) == want
    assert near_duplicates(nothing).count() == 0


def test_token_ids_equal_the_tokenizer_file(spark, docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(3)
    odd = ["".join(draw.choice("ab zé'stredvlm  \n\t　 19٣.,!-_\"😀漢'LLd") for _ in range(draw.randrange(40))) for _ in range(3000)]
    odd += ["a<|endoftext|>b  <|endoftext|>", "we'll they've ''s 's", "x" * 5000, "\x1c a"]
    made = spark.createDataFrame([(i, t, "", i, "") for i, t in enumerate(odd)], SHAPE)
    tokenizer = Tokenizer.from_file(path)
    encoded = encode(docs.unionByName(made), path).withColumn("kept_ids", F.col("ids"))
    rows = decode(encoded, path).collect()
    assert len(rows) == len(odd) + docs.count()
    given = {("", i): t for i, t in enumerate(odd)} | {(r["id"], r["carried"]): r["text"] or "" for r in docs.collect()}
    for row in rows:
        text = given[row["id"], row["carried"]]
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row["kept_ids"], "<u4").tolist() == want, repr(text[:80])
        assert row["decoded"] == tokenizer.decode(want, skip_special_tokens=False) == text
    assert encode(nothing, path).count() == 0


def test_quality_counts_equal_plain_ones(docs, nothing):
    for row in judge_quality(docs).collect():
        text, words = row["text"] or "", _words(row["text"])
        places: dict[tuple, list[int]] = {}
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k : k + 5]), []).append(k)
        repeated = {k + i for at in places.values() if len(at) > 1 for k in at for i in range(5)}
        lines = [x for x in text.split("\n") if _words(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert row["kept"] == (not row["failed"]) and not (row["kept"] and row["base_failed"])
    assert judge_quality(nothing).count() == 0


def test_quality_rules_by_hand(spark):
    prose = "the cat sat on the mat and looked at the dog in the garden"
    texts = {"prose": prose, "symbols": "$$$$$$$$ %%%%%%%% " * 3 + prose, "repeats": f"{prose}\n{prose}\n{prose}", "numbers": " ".join(map(str, range(100, 130)))}
    rows = judge_quality(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()
    assert {r["name"]: r["failed"] for r in rows} == {
        "prose": [], "symbols": ["symbol_ratio"], "repeats": ["repeat_ratio", "dup_line_ratio"], "numbers": ["stop_word_ratio"]
    }


def test_quality_runs_without_python(docs):
    plan = judge_quality(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_languages_of_held_out_documents(spark, sf_dir, nothing):
    known = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf_dir).where("held_out").join(known, "doc_id").collect()
    assert len(rows) > 100 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.98


def test_languages_of_odd_texts(spark, docs, nothing):
    taught = spark.createDataFrame([("the house and the garden", "en"), ("das Haus und der Garten", "de"), ("12 !", "xx"), (None, "yy")], "text string, lang string")
    profiles = learn_languages(taught)
    assert profiles.names == ["de", "en"]
    rows = identify_languages(docs, profiles).collect()
    assert all((r["lang_pred"] == UNKNOWN) == (not any(c.isalpha() for c in r["text"] or "")) and 0 <= r["score"] <= 1 for r in rows)
    assert {r["lang_pred"] for r in identify_languages(docs, learn_languages(taught.limit(0))).collect()} == {UNKNOWN}
    assert identify_languages(nothing, profiles).count() == 0


def test_languages_whose_texts_repeat_are_learned(spark):
    said = {"en": "the house and the garden", "de": "das Haus und der Garten", "fr": "la maison et le jardin", "es": "la casa y el jardín"}
    copies = spark.range(8_000).withColumn("lang", F.element_at(F.array(*map(F.lit, said)), (F.col("id") % 4 + 1).cast("int")))
    copies = copies.withColumn("text", F.element_at(F.create_map(*[F.lit(x) for pair in said.items() for x in pair]), F.col("lang")))
    profiles = learn_languages(copies, sample=50)
    assert profiles.names == sorted(said)
    found = identify_languages(spark.createDataFrame([(t,) for t in said.values()], "text string"), profiles)
    assert {r["text"]: r["lang_pred"] for r in found.collect()} == {t: lang for lang, t in said.items()}


def test_a_long_text_of_many_letters_has_a_bounded_vector():
    draw = np.random.default_rng(1)
    text = draw.integers(0x4E00, 0x9FA5, 300_000).astype("<u4").tobytes().decode("utf-32-le")
    begun = time.time()
    tracemalloc.start()
    assert abs(np.linalg.norm(text_vector(text)) - 1) < 1e-3
    assert tracemalloc.get_traced_memory()[1] < 600e6 and time.time() - begun < 60
    tracemalloc.stop()


def test_language_stage_keeps_every_document_with_a_letter(spark):
    texts = ["the house and the garden", "das Haus und der Garten", "the garden and a house", "12 !", None]

    def kept(*langs: str | None) -> dict[int, str]:
        rows = [(i, t, lang, "s", 1) for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        return {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()}

    assert kept(None, None, None, None, None) == {0: UNKNOWN, 1: UNKNOWN, 2: UNKNOWN}
    assert kept("en", "de", UNKNOWN, UNKNOWN, "en") == {0: "en", 1: "de", 2: "en"}


def test_sequences_hold_the_language_that_their_texts_are_in(spark):
    said = {"en": "the house and the garden by the river", "de": "das Haus und der Garten an dem Fluss"}
    rows = [(i, f"{said[lang]} {i}", lang) for i, lang in enumerate(["en", "de"] * 10)]
    rows += [(20, said["de"], "en"), (21, said["en"], None)]  # a wrong name and a missing one
    docs = spark.createDataFrame([(i, t, lang, "s", len(t)) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    packed = corpus_pipeline.pack_sequences(spark, corpus_pipeline.identify_language(spark, docs, ""), "").collect()
    assert {r["lang"]: sorted(r["doc_ids"]) for r in packed} == {"en": [*range(0, 20, 2), 21], "de": [*range(1, 20, 2), 20]}
    assert len({r["sequence_id"] for r in packed}) == len(packed) == 2


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = "a house by the sea", "quite another text on ships", "no word in common here"
    rows = [(3, one), (2, one), (2, one), (2, two), (None, one), (None, three), (None, three), (7, two), (8, "something else again today")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(2, one), (2, two), (None, three), rows[-1]], key=str)


def test_secrets_equal_plain_searches(spark, docs, nothing):
    # Made-up credentials.
    texts = [
        'Password : "hunter2hunter2" and token=abc', "api_key='A1b2C3d4' APIKEY=zzzzzz", "é AKIA" + "Q7" * 9 + " AKIA12",
        "deadbeef" * 4 + " " + "0a" * 11, "gh" + "p_" + "a1" * 20, "-----BEGIN RSA PRIVATE KEY-----", "ſecret=123456", "token =abcdef", None, "",
    ] + [t["text"] for t in docs.select("text").collect()]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), mask="<>").collect()
    for row in rows:
        text = texts[row["n"]]
        want = []
        for order, rule in enumerate(RULES):
            found = rule.compiled().finditer(text or "")
            want += [(m.start(), order, m.end()) for m in found if len(m[rule.group]) >= rule.least]
        assert [(s["start"], s["kind"], s["end"]) for s in row["secrets"]] == [(a, RULES[i].kind, b) for a, i, b in sorted(want)]
        assert want or row["text"] == text
    kinds = {s["kind"] for r in rows for s in r["secrets"]}
    assert {"assign", "access", "hex", "repository_token", "private_key"} <= kinds
    assert next(r["text"] for r in rows if r["n"] == 0) == '<>" and token=abc'
    assert find_secrets(nothing).count() == 0


def test_masks_cover_whole_private_keys(spark):
    # Made-up keys: random characters between the lines that mark a key.
    draw = random.Random(7)
    lines = ["".join(draw.choices("ABCXYZabcxyz0189+/", k=n)) for n in (64, 64, 64, 22)] + ["Qk9="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body, short = "\n".join(lines[:4]), "\n".join([*lines[:3], lines[4]])
    sealed = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{short}"
    texts = {
        f"a {begin}\n{body}\n{end} b": "a <> b", f"a {begin}\r\n{short}\r\n{end}\nb".replace("\n", "\r\n"): "a <>\r\nb",
        f'"{begin}\\n{lines[0]}\\n{lines[4]}\\n{end}\\n"': '"<>\\n"', f"{begin}\n{sealed}\n{end}": "<>",
        f"{begin}\n{short}\n\nWords after it": "<>\n\nWords after it", f"{begin}\n{body}\nWords after it": "<>\nWords after it",
        f"{begin}\n{sealed}": "<>", f"{begin} {' '.join(lines[:3])} and more": "<> and more",
        f"{begin}\nComment: {'long ' * 8_000}\n{body}\n{end} after": "<> after",
        f"{begin}\n{body}\n\nbetween\n{begin}\n{short}\n{end}": "<>\n\nbetween\n<>", f"The line {begin} opens a key": "The line <> opens a key",
    }
    rows = find_secrets(spark.createDataFrame([(t,) for t in texts], "text string").withColumn("given", F.col("text")), mask="<>").collect()
    assert {r["given"]: r["text"] for r in rows} == texts


def test_patterns_without_trigrams_search_everything():
    assert trigram_query(Rule("hex", "[0-9a-f]{24,}")) is None
    assert trigram_query(Rule("short", "ab|abcd")) is None
    assert trigram_query(Rule("optional", "(?:abc)?[0-9]+")) is None
    assert json.dumps(trigram_query(Rule("both", "abcd[0-9]+xyz"))) == '["and", [["or", [["and", ["abc", "bcd"]]]], ["or", [["and", ["xyz"]]]]]]'


def _packed_plainly(sizes: list[int], lengths: dict[int, float]) -> list[tuple[int, list[int]]]:
    """Sequences by the same rule as the operator's, with a list of what is left."""
    left, out = sorted(sizes, reverse=True), []
    while left:
        trials = []
        for capacity in (c for c in lengths if c >= left[0]):
            content, free = [], capacity
            for size in left:
                if size <= free:
                    content.append(size)
                    free -= size
            shrunk = min((c for c in lengths if c >= sum(content)), key=lengths.get)
            trials.append((lengths[shrunk] / sum(content), shrunk, content))
        _, capacity, content = min(trials, key=lambda t: t[0])
        for size in content:
            left.remove(size)
        out.append((capacity, content))
    return out


def test_packing_equals_a_plain_version():
    draw = random.Random(8)
    for lengths in ({10: 1.0, 20: 2.02, 40: 4.1}, {16: 3.0, 17: 1.0}):
        sizes = [draw.randrange(1, max(lengths) + 1) for _ in range(300)]
        found = [(capacity, [sizes[i] for i in members]) for capacity, members in best_fit(np.array(sizes), lengths)]
        assert found == _packed_plainly(sizes, lengths)


def test_sequences_give_back_every_document(spark, texts):
    whole = {n: t for n, (_, t) in enumerate(texts)}
    docs = spark.createDataFrame(list(whole.items()), "doc_id long, text string").repartition(3)
    ids = docs.withColumn("text", F.encode(F.coalesce("text", F.lit("")), "utf-16le"))  # stands for token ids, here of two bytes
    for made, end, code in ((docs, b"\0", "utf-8"), (ids, b"\1\0", "utf-16-le")):
        parts: dict[int, list] = {}
        for row in pack_documents(made, end=end).collect():
            at = 0
            for i, start, length in zip(row["doc_ids"], row["starts"], row["lengths"], strict=True):
                parts.setdefault(i, []).append((start, row["content"][at : at + length * len(end)]))
                at += length * len(end)
            assert at == len(row["content"]) == row["used"] * len(end)
        joined = {i: b"".join(x for _, x in sorted(own)) for i, own in parts.items()}
        assert {i: x.removesuffix(end).decode(code) for i, x in joined.items()} == {i: t or "" for i, t in whole.items()}


def test_sequences_hold_every_byte_once(docs, texts, nothing):
    rows = pack_documents(docs).collect()
    held: dict[int | None, int] = {}
    for row in rows:
        assert row["capacity"] in LENGTHS and row["used"] == sum(row["lengths"]) <= row["capacity"]
        assert row["capacity"] == min(c for c in LENGTHS if c >= row["used"])
        for i, length in zip(row["doc_ids"], row["lengths"], strict=True):
            held[i] = held.get(i, 0) + length
    want: dict[int | None, int] = {}
    for i, text in texts:
        want[i] = want.get(i, 0) + len((text or "").encode()) + 1
    assert held == want
    pieces = {(i, s): n for r in rows for i, s, n in zip(r["doc_ids"], r["starts"], r["lengths"], strict=True)}
    assert all((73, s + max(LENGTHS)) in pieces for (i, s), n in pieces.items() if i == 73 and s + n < 150_001)
    assert sum(r["used"] for r in rows) / sum(r["capacity"] for r in rows) > 0.95
    assert pack_documents(nothing).count() == 0


def test_digests_of_repeated_passages(spark, sf_dir):
    rows = {r["doc_id"]: r for r in queries.repeated_passages(spark, sf_dir).collect()}
    untouched = [r for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect() if rows[r["doc_id"]]["n_removed"] == 0]
    assert len(rows) == 1000 and untouched
    for doc in untouched:
        assert rows[doc["doc_id"]]["kept_sha256"] == hashlib.sha256(" ".join(_words(doc["text"])).encode()).hexdigest()
