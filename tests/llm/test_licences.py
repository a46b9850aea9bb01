"""Licence places against a plain search through the words of each text."""

import random
import re

from propspark.llm import jobs, licences


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for t in licences.STATEMENTS + licences.PASSAGES:
        own, key = t.words.split(), t.key.split()
        key_at = next((k for k in range(len(own)) if own[k : k + len(key)] == key), 0)
        for start in range(-len(own), len(words)):
            at = lambda k: words[start + k] if 0 <= start + k < len(words) else None
            share = sum(at(k) == w for k, w in enumerate(own)) / len(own)
            if share >= t.share - 1e-9 and all(at(key_at + k) == w for k, w in enumerate(key)):
                found.append((start, start + len(own) - 1, t.label, t.exact, share))
    return len(words), sorted(f for f in found if f[3] or not any(g[0] == f[0] and g[1] > f[1] for g in found))


def test_equals_plain_search(spark):
    r = random.Random(2)
    phrases = [t.words for t in licences.STATEMENTS + licences.PASSAGES]
    texts = [None, "", "MIT", "cc-by-nc cc by nc", "Under the MİT License", "under the Kit license", "x" * 50_000, "under the mit license " * 3000]
    for _ in range(300):
        words = []
        for _ in range(r.randrange(6)):
            own = r.choice(phrases).split()
            if r.random() < 0.5:
                own[r.randrange(len(own))] = r.choice(["é", "the", "mit"])
            words += own[r.choice([0, 0, 0, 2]) :] + r.choices(["mit", "the", "ß1", "license", "of"], k=r.randrange(4))
        texts.append(r.choice([" ", "\n", ". ", "_-"]).join(words).title() if r.random() < 0.5 else " ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licences.scan(docs).collect():
        assert (row["n_words"], [tuple(m) for m in row["found"]]) == brute_force(texts[row["doc_id"]])


def test_digest_of_places(spark, tmp_path):
    text = "Apache License, Version 2.0; under the MIT license. cc by nc"
    rows = [(1, text, 0), (1, text, 1), (None, None, 2)]
    spark.createDataFrame(rows, "doc_id long, text string, found int").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, jobs.document_licences(spark, str(tmp_path)).collect()), key=repr)
    assert got == [(1, 12, 3, 0, 9, "apache-2,cc-by-nc,mit", "apache-2,cc-by-nc,mit", 1.0)] * 2 + [(None, 0, 0, None, None, "", "", 0.0)]


def test_conditions_of_creative_commons(spark):
    names = {
        "4.0": "cc-by",
        "-NonCommercial 4.0": "cc-by-nc",
        "-NoDerivatives 4.0": "cc-by-nd",
        "-ShareAlike 3.0": "cc-by-sa",
        " Non-Commercial Share Alike": "cc-by-nc-sa",
        "-NonCommercial-NoDerivs": "cc-by-nc-nd",
    }
    rows = [(k, f"This is licensed under the Creative Commons Attribution{' ' * name[0].isdigit()}{name} licence.") for k, name in enumerate(names)]
    got = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[m["label"] for m in r["found"]] for r in got] == [[label] for label in names.values()]
