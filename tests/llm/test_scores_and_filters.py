"""Scores by how well they tell made-up kinds of text apart, rules and notices by plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F

from billcycle.llm import language_model, quality_classifier
from billcycle.llm.license_scan import GRANTS, NOTICES, license_notices
from billcycle.llm.quality_rules import RULES, judged
from billcycle.llm.url_filter import judged_urls
from tests.llm.conftest import ODD_TEXTS

LOWER = {c: c + 32 for c in range(65, 91)}


def test_classifier_tells_unseen_text_apart(spark, documents, prose):
    texts = [prose(i) if i % 2 else prose(i).replace(" ", "%%% ") for i in range(120)]
    docs = documents(texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(81, None)], "doc_id bigint, label int")
    model = quality_classifier.fit(docs, labels)
    got = {r.doc_id: r.score for r in quality_classifier.scored(docs, model).collect()}
    assert len(got) == len(texts + ODD_TEXTS) and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == (i % 2 == 1) for i in range(80, 120)) >= 38
    kept = {r.doc_id for r in quality_classifier.good_documents(docs, model).collect()}
    assert kept == {i for i, s in got.items() if s >= 0.5}
    one_kind = quality_classifier.fit(docs, labels.where("label = 1"))
    assert {r.score > 0.9 for r in quality_classifier.scored(docs, one_kind).collect()} == {True}


def test_language_model_prefers_its_target(documents, prose):
    texts = [" ".join(prose(i % 2, 30).split()[i % 7 :]) for i in range(40)] + ODD_TEXTS
    docs = documents(texts)
    got = {r.doc_id: r for r in language_model.scored(docs, F.expr("doc_id < 40 and doc_id % 2 = 1")).collect()}
    assert min(got[i].score for i in range(1, 40, 2)) > max(got[i].score for i in range(0, 40, 2))
    assert got[40].n_words == 0 and got[40].score == 0
    nothing = language_model.scored(docs, F.lit(None).cast("boolean"), F.lit(False)).collect()
    assert len(nothing) == len(texts) and {r.score for r in nothing} == {0}
    assert language_model.scored(docs.where("false"), F.lit(True)).count() == 0


def plain_losses(texts, learned):
    """Mean loss of each text by a model of the texts with the numbers `learned`; words and pairs found once in all texts are unknown."""
    runs = [["", *(w.translate(LOWER) for w in re.findall(r"[^\x20\x09-\x0D]+", t or ""))] for t in texts]

    def counted(own):
        return Counter(w for r in own for w in r[1:]), Counter(p for r in own for p in pairwise(r))

    (every, every_pair), (words, pairs) = counted(runs), counted([runs[i] for i in learned])
    known = {w for w, n in every.items() if n > 1}
    size = words.total() + len(known) + 1
    words[""] = sum(len(runs[i]) > 1 for i in learned)
    rare = sum(n for w, n in words.items() if w and w not in known)

    def loss(before, own):
        follows = pairs[before, own] / max(words[before], 1) if every_pair[before, own] > 1 else 0
        return -math.log(0.7 * follows + 0.3 * (words[own] + 1 if own in known else rare + 1) / size)

    return [sum(loss(*p) for p in pairwise(r)) / max(len(r) - 1, 1) for r in runs]


def test_losses_equal_plain_counts_however_the_text_is_dealt(documents, prose, monkeypatch):
    rare = [f"subject{i} term{i}" for i in range(3)]
    texts = [r for r in rare for _ in range(2)] + ["common words " * 200_000, "subject0 term1", "never seen", *ODD_TEXTS]
    texts += [" ".join(prose(i % 5, 60).split()[i % 7 :]) for i in range(30)]
    docs, target = documents(texts), [i for i in range(len(texts)) if i < 6 or i % 3 == 0]
    got = []
    for size in (language_model.BLOCK_BYTES, 100_000, 7_000):  # from one block and shard to hundreds
        monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
        monkeypatch.setattr(language_model, "SHARD_BYTES", size)
        got.append(sorted(tuple(r) for r in language_model.scored(docs, F.expr("doc_id < 6 or doc_id % 3 = 0")).collect()))
    assert got[0] == got[1] == got[2] and len(got[0]) == len(texts)
    for place, learned in ((2, range(len(texts))), (3, target)):
        want = plain_losses(texts, learned)
        assert max(abs(r[place] - w) for r, w in zip(got[0], want, strict=True)) < 1e-6


def test_measures_equal_plain_counts(documents, prose):
    texts = [prose(1), "a b c a b c a b\n\n a \n a \nx", "#1 $ & <p>\n#1 $ & <p>", "a a a a", *ODD_TEXTS]
    want = {}
    for i, text in enumerate(texts):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {k for j in range(len(w) - 2) if runs[tuple(w[j : j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
    got = judged(documents(texts)).collect()
    assert got == judged(documents(texts)).collect() and judged(documents(texts).where("false")).count() == 0
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == want
    assert got[0].failed_rule is None and all(r.failed_rule in RULES for r in got[1:])


def test_notices_are_found_wherever_they_stand(documents, prose):
    kinds = list(NOTICES)
    texts = [f"{prose(i, 3 * i)} {NOTICES[k].upper()} {prose(i, 50)}" for i, k in enumerate(kinds)] + [prose(9), "license", *ODD_TEXTS]
    texts.append("This work is licensed under the GNU General Public License, version 9.")  # one word of twelve differs
    got = {(r.doc_id, r.license_id) for r in license_notices(documents(texts)).collect()}
    assert got == {(i, k) for i, k in enumerate(kinds)} | {(len(texts) - 1, "GPL-3.0")}


def test_licence_texts_and_versions_are_told_apart(documents, prose):
    grants = [(k, t) for k, own in GRANTS.items() for t in own]
    texts = [f"{prose(i, 5 * i)}\n{t.replace(' ', chr(10) + ' * ', 3)} {prose(i, 60)}" for i, (_, t) in enumerate(grants)]
    texts.append(f"{NOTICES['GPL-2.0']} {NOTICES['GPL-3.0']}")
    got = {(r.doc_id, r.license_id) for r in license_notices(documents(texts)).collect()}
    assert got == {(i, k) for i, (k, _) in enumerate(grants)} | {(len(grants), "GPL-2.0"), (len(grants), "GPL-3.0")}
    own = " ".join(f"word{i}" for i in range(40))  # no word comes twice
    assert [r.doc_id for r in license_notices(documents([prose(1), f"{prose(2)} {own}"]), {"own": own}).collect()] == [1]


def rule_table(spark, rules):
    return spark.createDataFrame(list(rules.items()), "rule string, verdict string")


def test_urls_follow_the_longest_rule_or_their_template(spark):
    rules = {"net/": "allow", "example.net/ads/": "block", "org/": "block", "good.org/": "allow"}
    urls = {
        "http://A.Example.NET/ads/1?x": ("a.example.net", "/ads/1", "example.net/ads/", "block"),
        "https://example.net/x#/ads/": ("example.net", "/x", "net/", "allow"),
        "https://net": ("net", "", None, "allow"),
        "ftp://a.good.org/": ("a.good.org", "/", "good.org/", "allow"),
        "notgood.org/": ("", "", None, "allow"),
        "x://notgood.org/a": ("notgood.org", "/a", "org/", "block"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id bigint, url string, template string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages, rule_table(spark, rules)).collect()}
    assert got == dict(enumerate(urls.values()))


def test_a_template_goes_with_nearly_all_of_its_pages(spark):
    rules = {f"shop.test/item/{i}": "block" for i in range(10, 40)}
    pages = spark.createDataFrame(
        [(i, f"http://shop.test/item/{i}") for i in range(10, 43)] + [(99, "http://shop.test/about/us")], "page_id bigint, url string"
    )
    got = {r.page_id: r.verdict for r in judged_urls(pages, rule_table(spark, rules)).collect()}
    assert got[41] == "block" and got[99] == "allow"


def verdicts(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: r.verdict for r in judged_urls(pages, rule_table(spark, rules)).collect()}
    return {url: got[i] for i, url in enumerate(urls)}


def test_sections_deep_in_a_path_are_told_apart(spark):
    deep = "http://a.test/a/b/c/d/e/f/g/h"
    urls = [f"{deep}/{kind}/{i}.html" for kind in ("bad", "good") for i in range(60)]
    got = verdicts(spark, urls, {f"a.test/a/b/c/d/e/f/g/h/bad/{i}.": "block" for i in range(30)})
    assert {u for u, v in got.items() if v == "block"} == set(urls[:60])
    assert verdicts(spark, [], {"a/": "block"}) == {}


def test_known_pages_decide_however_many_others_there_are(spark):
    urls = [f"http://b.test/ads/{i}" for i in range(1000, 1500)] + [f"http://b.test/news/{i}" for i in range(1000, 1100)]
    rules = {f"b.test/ads/{i}": "block" for i in range(1000, 1040)} | {f"b.test/news/{i}": "allow" for i in range(1000, 1040)}
    got = verdicts(spark, urls, rules)
    assert {u for u, v in got.items() if v == "block"} == set(urls[:500])


def test_any_number_of_rules_is_looked_up(spark):
    rules = {f"{i}.test/{'x' * (i % 40)}": "block" for i in range(100_000)} | {"77.test/xx": "allow"}
    got = verdicts(spark, ["http://www.77.test/" + "x" * 50, "http://77.test/xxa", "http://77.test/", "http://test/"], rules)
    assert list(got.values()) == ["block", "allow", "allow", "allow"]


def test_classifier_learns_from_the_end_of_long_texts(spark, documents, prose):
    """All texts begin alike for 25,000 characters; only what follows tells them apart."""
    start = prose(999, 6000)
    texts = [start + (prose(i, 3000) if i % 2 else prose(i, 3000).replace(" ", "%%% ")) for i in range(60)]
    assert len(start) > 25_000
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, label int")
    docs = documents(texts)
    got = {r.doc_id: r.score for r in quality_classifier.scored(docs, quality_classifier.fit(docs, labels)).collect()}
    assert sum((got[i] >= 0.5) == (i % 2 == 1) for i in range(40, 60)) >= 19
