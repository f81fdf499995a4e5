"""Secrets, licenses and quality rules against plain Python, on rows made up for the tests."""

import random
import re
import string
import time
from collections import Counter

from pyspark.sql import functions as F

from kervan.llm.license_scan import FAMILIES, SENTENCES, detect_licenses, keyword, license_words, signature_rules
from kervan.llm.quality import rate_quality
from kervan.llm.secret_scan import find_secrets, mask_secrets, spans_of

# Made up for the tests: no real credentials.
RANDOM_KEY = "".join(random.Random(5).choices(string.ascii_letters + string.digits, k=40))
PROSE = "The service reads its settings from a file and starts the workers that answer requests. " * 8


def table(spark, texts):
    return spark.createDataFrame([(i, t, "keep") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words string")


def test_secret_shapes_and_their_limits():
    assert spans_of("x password = 'abcd1234' y") == [(2, 22, "assign")]
    assert spans_of("TOKEN:short") == []
    assert spans_of("token:secret:abcdefghijk") == []  # the short match uses up the second name
    assert spans_of("paſſword=abcdefgh12") == []  # other letters than a-z don't fold
    assert spans_of("é AKIA" + "A1" * 6) == [(2, 18, "access")]
    assert spans_of("f" * 31) == [] and spans_of("f" * 32) == [(0, 32, "hex")]
    assert spans_of(None) == spans_of("") == []


def test_only_incompressible_strings_in_sensitive_context_are_novel():
    found = spans_of(PROSE + "The auth header holds " + RANDOM_KEY + " for now. " + PROSE)
    assert [s[2] for s in found] == ["novel"]
    assert spans_of(PROSE + "The auth header holds default_configuration_manager for now. " + PROSE) == []
    assert spans_of(PROSE + "The first part is called " + RANDOM_KEY + " for now. " + PROSE) == []


def test_a_name_joined_to_its_value_is_context():
    long_name = "PRIVATE_" + "PART_OF_THE_SERVICE_" * 3 + "X"
    for name in ("PRIVATE_KEY", "auth", "AWS_SECRET_ACCESS_KEY", "--set=auth.value", long_name):
        text = f"{PROSE}\n{name}={RANDOM_KEY}\n{PROSE}"
        start = text.index(RANDOM_KEY)
        assert spans_of(text) == [(start, start + 40, "novel")], name
    assert spans_of(f"{PROSE}\nPART_NUMBER={RANDOM_KEY}\n{PROSE}") == []
    assert spans_of(f"{PROSE}\nAUTH_CLASS=default_configuration_manager\n{PROSE}") == []


def test_long_secrets_of_every_alphabet_are_novel():
    rng = random.Random(7)
    for alphabet in (string.ascii_letters + string.digits + "+/", "0123456789ABCDEF", string.ascii_uppercase + "234567"):
        for length in (64, 300, 1000, 4000):
            value = "".join(rng.choices(alphabet, k=length))
            for around in (PROSE, "", "".join(rng.choices(alphabet, k=600)) + " "):
                text = f"{around}the auth value is {value} {around}"
                start = text.index(value)
                assert (start, start + length, "novel") in spans_of(text), (alphabet, length, around[:9])


def test_private_keys_are_found_whole():
    body = "".join(random.Random(8).choices(string.ascii_letters + string.digits + "+/", k=25 * 64))  # made up: no key
    lines = [body[i : i + 64] for i in range(0, len(body), 64)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----\n", "\n-----END RSA PRIVATE KEY-----\n"
    for head in ("", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"):
        text = PROSE + begin + head + "\n".join([*lines, "Zm9v"]) + end + PROSE
        assert spans_of(text) == [(len(PROSE + begin), text.index(end), "novel")]
    cut = spans_of(PROSE + begin + "\n".join(lines))
    assert len(cut) == 25 and {b - a for a, b, _ in cut} == {64}
    assert spans_of(PROSE + begin + "your key goes here" + end + PROSE) == []


def test_masked_text_keeps_everything_else(spark):
    df = table(spark, ["a password=12345678 b", None, "", "token = \"" + "ab12" * 10 + "\" end"])
    rows = df.select("doc_id", mask_secrets("text").alias("t"), find_secrets("text").alias("s")).orderBy("doc_id").collect()
    assert [r.t for r in rows] == ["a [secret] b", None, "", "[secret]\" end"]
    assert [len(r.s) for r in rows] == [1, 0, 0, 2]


def test_license_detections(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0. MIT License; MIT license!",
        "cc-by and CC BY-NC 4.0, über GNU General Public License",
        None,
        "...",
        "SPDX-License-Identifier: MPL-2.0",
        "no such thing",
    ]
    rows = {r.doc_id: r for r in detect_licenses(table(spark, texts)).collect()}
    kept = {i: sorted((m.label, m.form, m.first, m.last) for m in r.licenses if m.kept) for i, r in rows.items()}
    assert kept[0] == [("apache", "grant", 0, 7), ("mit", "mention", 8, 9), ("mit", "mention", 10, 11)]
    assert kept[1] == [("cc-by", "mention", 0, 1), ("cc-by-nc", "version", 3, 7), ("gpl", "mention", 9, 12)]
    assert kept[2] == kept[3] == kept[5] == [] and rows[2].n_words == rows[3].n_words == 0
    assert ("mpl", "identifier", 0, 5) in kept[4]
    assert [rows[i].n_words for i in (0, 1, 5)] == [12, 13, 3]


def test_every_rule_fires_behind_its_keyword(spark):
    """The plain reading of each name has the rule's keyword and passes the gate."""
    rules = signature_rules()
    assert len(rules) > 200
    plain = lambda p: re.sub(r"\[(.).*?\]", r"\1", re.sub(r" \?|.\?", "", re.sub(r"\(\?:.*?\)\??", "", p)))
    names = [(label, plain(n)) for label, _, names in FAMILIES for n in names]
    assert all(keyword(n) in plain(n) for _, _, ns in FAMILIES for n in ns)
    found = detect_licenses(table(spark, [f"see {n} ." for _, n in names])).orderBy("doc_id").collect()
    assert [n for (label, n), r in zip(names, found) if label not in [m.label for m in r.licenses]] == []


def test_license_texts_are_found_without_their_names(spark):
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to",
    ]
    rows = detect_licenses(table(spark, texts)).orderBy("doc_id").collect()
    assert [[m.label for m in r.licenses if m.kept] for r in rows] == [["mit"], ["bsd"], ["apache"]]
    plain = [re.sub(r"\(\?:([a-z ]+)[^)]*\)\??", r"\1", text).replace("?", "").replace("  ", " ") for _, text in SENTENCES]
    rows = detect_licenses(table(spark, plain)).orderBy("doc_id").collect()
    assert [label for (label, _), r in zip(SENTENCES, rows) if label not in [m.label for m in r.licenses if m.kept]] == []


def plain_licenses(text):
    """Matches of every rule, and whether an earlier rule's match contains them, pair by pair."""
    words = " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())) + " "
    hits = []
    for rule, r in enumerate(signature_rules()):
        for m in re.finditer(r["regex"], words):
            first = words.count(" ", 0, m.start()) - 1
            hits.append((first, first + m[0].count(" "), rule, r["label"]))
    return sorted((a, b, label, not any(o[2] < rule and o[0] <= a and o[1] >= b for o in hits)) for a, b, rule, label in hits)


def test_licenses_match_plain_python(spark):
    rng = random.Random(7)
    parts = ["licensed under the", "GNU", "General Public License", "version 2", "MIT License", "CC-BY", "-NC", "4.0", "SPDX-License-Identifier: MIT", "über", "BSD license", "2.0", "Apache License", "\n"]
    parts += [text for _, text in SENTENCES[:5]]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(40)] + [None, "", "mit license", "mit license " * 500]
    rows = detect_licenses(table(spark, texts)).orderBy("doc_id").collect()
    assert [sorted((m.first, m.last, m.label, m.kept) for m in r.licenses) for r in rows] == [plain_licenses(t) for t in texts]


def test_many_license_names_take_linear_time(spark):
    def seconds(n):
        start = time.monotonic()
        (row,) = detect_licenses(table(spark, ["under the MIT License or the Apache License 2.0, " * n])).select(F.size(F.filter("licenses", lambda m: m["kept"]))).collect()
        assert row[0] == 2 * n
        return time.monotonic() - start

    seconds(10)
    assert seconds(16000) < 4 * seconds(4000) + 5


def test_words_follow_the_definition(spark):
    text = "Ünï-cödé 9a_b\tX y  "
    got = spark.createDataFrame([(text,)], "t string").select(license_words("t")).first()[0].split(" ")
    assert [w for w in got if w] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def plain_quality(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        covered |= {i, i + 1, i + 2} if counts[w] > 1 else set()
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["a", "b", "the", "é#", "x|y", "\n", "\n\n", "\x0b"], k=rng.randint(0, 120))) for _ in range(60)]
    texts += [None, "", " ", "\n", "a", "a b", "a b c", "a b c a b c", "\U0001f600   x", "same line\nsame line\n \n"]
    rows = rate_quality(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == [plain_quality(t) for t in texts]
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)


def test_quality_verdict_follows_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = rate_quality(docs).join(labels, "doc_id").filter(~F.col("base_failed")).groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, rows))
    assert kept[1] >= 0.99 and kept[0] <= 0.4


def test_languages_without_a_reference_are_not_judged_by_words(spark):
    """Made-up prose of words that no reference lists."""
    rng = random.Random(3)
    words = ["casa", "gatto", "perché", "sempre", "lungo", "mattina", "strada", "piccolo", "parlare", "verde"]
    text = ". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(40)) + "."
    rows = spark.createDataFrame([(0, text, "it"), (1, text, None), (2, text, "en")], "doc_id int, text string, lang string")
    assert [(r.kept, r.word_distance is None) for r in rate_quality(rows).orderBy("doc_id").collect()] == [(True, True), (True, True), (False, False)]


def test_long_chains_of_names_take_linear_time():
    """One token after another, joined by "=", none of them sensitive (made up for the test)."""
    def seconds(n):
        start = time.process_time()
        assert spans_of("=".join(["abcdefghijklmnopqrst"] * n)) == []
        return time.process_time() - start

    seconds(100)
    assert seconds(80_000) < 20 * max(seconds(10_000), 0.01)


def test_empty_tables(spark):
    none = table(spark, [])
    assert rate_quality(none).count() == detect_licenses(none).count() == none.select(find_secrets("text")).count() == 0
