"""Corpus operators against plain statements of their rules.

All texts, labels, vectors, pages and credentials here are made up for the test.
"""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from clicktally.llm.cover_tree import CoverTree, linked_points, near_vectors, unit_vectors
from clicktally.llm.decontamination import benchmark_passages, without_benchmark
from clicktally.llm.line_runs import without_repeated_lines
from clicktally.llm.main_text import ArticleModel, labelled_pages, main_texts
from clicktally.llm.mixing import mix_sources
from clicktally.llm.near_duplicates import _crowded_pairs, near_duplicates
from clicktally.llm.repeated_bytes import cut_repeated_bytes
from clicktally.llm.secrets import find_secrets, spans_text
from clicktally.llm.token_counts import WORD_START, GreedyCounter, token_counts
from clicktally.llm.toxicity import NEIGHBOURS, NearestExamples, learn_toxicity, toxicity, without_toxic, word_weights

SCHEMA = "doc_id long, text string, source string, kept boolean, n_words string"


def table(spark, texts, sources=None):
    """Documents with extra columns whose names clash with results."""
    rows = [(i, t, sources[i] if sources else "a", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def words(pick, n):
    return " ".join("".join(pick.choices("abcdefg", k=pick.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    base = [words(pick, 120) for _ in range(12)]
    near = [b.replace(b.split()[40], "changed", 1) for b in base[:6]]
    return [*base, *near, base[0], base[0], None, "", "  \n ", "one two", "one two", "é" * 150, words(pick, 9000)]


def test_greedy_tokens_match_a_plain_longest_match(spark, texts):
    pick = random.Random(1)
    pieces = {WORD_START, *"abcdef", *(words(pick, 1) for _ in range(200)), *(WORD_START + words(pick, 1) for _ in range(80))}

    def plain(word):
        n = 0
        while word:
            length = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
            n += 1 if length else len(word[0].encode())
            word = word[max(1, length):]
        return n

    counter = GreedyCounter(pieces)
    for word in {w for t in texts for w in (t or "").split()}:
        assert counter.count(WORD_START + word) == plain(WORD_START + word)
    got = {r.doc_id: r.n_tokens for r in token_counts(table(spark, texts), sorted(pieces)).collect()}
    assert got == {i: sum(plain(WORD_START + w) for w in (t or "").split()) for i, t in enumerate(texts)}


def test_benchmark_passages(spark, texts):
    item = " ".join(texts[1].split()[20:40])
    items = spark.createDataFrame([(7, item.upper()), (8, "one, two!"), (None, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_passages(table(spark, texts), items).collect()}
    assert (found[1].n_hit, found[1]["items"]) == (20, ["7"])
    span = found[1].spans[0]
    assert texts[1][span.start : span.end] == item
    assert {i for i, r in found.items() if r.n_hit} == {1, 13, 23, 24}
    clean = {r.doc_id for r in without_benchmark(table(spark, texts), items).collect()}
    assert clean == {i for i, r in found.items() if not r.n_hit}
    assert benchmark_passages(table(spark, texts), items.limit(0)).where("n_hit > 0").count() == 0


def test_secrets_and_their_company(spark):
    key = "aB3" + "xY7/" * 9 + "z"
    rows = [f"é api_key: 'abc123' AKIA{'A1' * 9}", f"login: anna {key}", f"lonely {key}", None, "secret=token:abcdef"]
    got = {r[0]: r[1:] for r in find_secrets(table(spark, rows)).select("doc_id", spans_text("base"), spans_text("linked")).collect()}
    assert got[0] == ("assign:2:18,access:20:42", "")
    assert got[1][1] == f"name:0:11,key:12:{12 + len(key)}"
    assert got[2] == got[3] == got[4] == ("", "")


def test_sure_secrets_match_a_plain_search(spark):
    pick = random.Random(8)
    parts = ["password", "Api_Key", "token", "=", ": ", '"', "'", " ", "é", "AKIA", "A1B2C3D4E5F6G7H8J9", "0a1b2c3d4e5f", "xy", "\n", "secret"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(150)] + ["token=abcdef " * 20_000]
    patterns = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I, 2, 6),
        "access": (r"()(AKIA[A-Z0-9]+)", 0, 2, 20), "hex": (r"()([0-9a-f]+)", 0, 2, 24),
    }
    want = {}
    for i, text in enumerate(texts):
        found = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, flags, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
        want[i] = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    started = time.monotonic()
    got = dict(tuple(r) for r in find_secrets(table(spark, texts)).select("doc_id", spans_text("base")).collect())
    assert got == want
    assert time.monotonic() - started < 60  # 20,000 finds in one text


def test_repeated_bytes_match_brute_force(spark, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        want[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    assert {r.doc_id: bytes(r.kept) for r in cut_repeated_bytes(table(spark, texts)).collect()} == want


def test_repeated_bytes_of_rows_delivered_again(spark):
    pick = random.Random(12)
    one, two, three = (words(pick, 60) for _ in range(3))
    rows = [(1, one), (1, one), (2, two), (2, f"{two} {three}"), (2, two), (3, one), (3, one), (4, three), (4, three)]
    got = cut_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in got)
    assert [k for k in kept if k[0] != 2] == [(1, one), (1, one), (3, ""), (3, ""), (4, ""), (4, "")]
    # The two texts of document 2 share their first part, which one of them keeps.
    assert [t for i, t in kept if i == 2] in (sorted([two, two, f" {three}"]), ["", "", f"{two} {three}"])


def test_repeated_lines(spark):
    line = "a line that is long enough to count as a run all by itself, surely"
    rows = [f"{line}\nfirst", f"short\n{line}\nsecond", line, "a\nb", "a\nb", None, "", "\n".join("ab cd ef gh ij kl mn".split() * 4)]
    got = {r.doc_id: r.text for r in without_repeated_lines(table(spark, rows)).collect()}
    assert got[0] == rows[0] and got[1] == "short\nsecond" and 2 not in got
    assert got[3] == got[4] == "a\nb" and got[5] is None and got[6] == ""


def test_short_lines_that_many_documents_share(spark):
    pick = random.Random(11)
    own = [words(pick, 12) for _ in range(30)]
    rows = [f"{text}\nAll rights reserved.\n{text[::-1]}\n\n}}" for text in own]
    got = {r.doc_id: r.text for r in without_repeated_lines(table(spark, rows)).collect()}
    assert got == {0: rows[0]} | {i: f"{own[i]}\n{own[i][::-1]}\n\n}}" for i in range(1, 30)}


def test_main_text(spark):
    pages = [
        (1, "u", "<nav><a href=x>Home</a></nav><article><h1>T &amp; t</h1><p>One\n two<b>!</b></p><p>x</p></article><footer>f</footer>"),
        (2, "u", "<body><div class='menu'><ul><li><a>m</a></ul></div><div class='post-content'><p>Real text, and quite some of it.<p>More</div>"
                 "<div id='comments'><p>A reader's view</p></div><script>var t='</p>';</script></body>"),
        (3, "u", None), (4, "u", ""),
        (5, "u", "<head><title>t</title><nav><form><select><option>a<option>b</select></form></nav><article><p>After open options.</article>"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_texts(frame, ArticleModel(labelled_pages())).collect()}
    assert got == {1: "T & t One two! x", 2: "Real text, and quite some of it. More", 3: "", 4: "", 5: "After open options."}


def test_main_text_outside_block_elements():
    model = ArticleModel(labelled_pages())
    story = "Some plain words that tell a story, one after the other. " * 8
    told = story.strip()
    assert model.main_text("Just a line.") == "Just a line."
    assert model.main_text(f"<html><body>{story}<br><br>{story}</body></html>") == f"{told} {told}"
    menu = "<ul class=menu><li><a href=x>Home</a><li><a href=y>News</a></ul>"
    assert model.main_text(f"<body>{menu}{story}<br>{story}<footer>Imprint</footer>") == f"{told} {told}"
    assert model.main_text(f"<body><a href=#m>Skip</a><article><p>{story}</p></article></body>") == told


def test_main_text_of_paragraphs_directly_in_the_body():
    model, pick = ArticleModel(labelled_pages()), random.Random(9)
    for count in (1, 2, 5, 14, 15, 600, 5_000):
        told = [words(pick, 40) for _ in range(count)]
        story = "".join(f"<p>{t}</p>" for t in told)
        menu = "<div class=menu><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></div>"
        assert model.main_text(f"<html><body>{story}</body></html>") == " ".join(told), count
        assert model.main_text(f"<body>{menu}<h1>A title</h1>{story}<footer>Imprint</footer>") == " ".join(["A title", *told]), count
        assert model.main_text(f"<body>{menu}<article>{story}</article>") == " ".join(told), count
    assert main_texts_of([None, "", "<p></p>"], model) == ["", "", ""]


def main_texts_of(pages, model):
    return [model.main_text(page) for page in pages]


def test_toxicity(spark):
    pick = random.Random(5)
    rows = [words(pick, 60) + (" Nastyword" if i % 5 == 0 else "") for i in range(300)] + [None, ""]
    docs = table(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    got = {r.doc_id: r.score for r in toxicity(docs, model).collect()}
    assert all((got[i] >= 0.3) == (i % 5 == 0) for i in range(200, 300)) and got[300] == got[301] < 0.3
    assert without_toxic(docs, model).count() == 242
    assert learn_toxicity(docs, labels.limit(0)).score([b"a"])[0] == 0


def test_nearest_examples_match_a_plain_cosine():
    pick = random.Random(15)
    texts = [Counter(w.encode() for w in words(pick, pick.choice([0, 1, 30, 400])).split()) for _ in range(150)]
    toxic, idf = [i % 3 == 0 for i in range(150)], {w: pick.uniform(1, 9) for t in texts for w in t}
    model = NearestExamples(idf, texts, toxic, list(range(150)))
    weight = word_weights(texts, np.array(toxic, float), idf)

    def unit(counts):
        vector = {w: weight[w] * (1 + math.log(n)) for w, n in counts.items() if w in weight}
        length = math.sqrt(sum(x * x for x in vector.values()))
        return {w: x / length for w, x in vector.items()}

    for query in texts:
        x = unit(query)
        plain = sorted((sum(x[w] * y[w] for w in x.keys() & y.keys()) for y in map(unit, texts)), reverse=True)[:NEIGHBOURS]
        near, places = model.nearest(*model.vector(query))
        assert np.allclose(near, [s for s in plain if s > 0], atol=1e-6) and len(set(places)) == len(places)


def test_a_toxic_word_of_few_texts_counts():
    pick = random.Random(16)
    texts = [Counter(w.encode() for w in words(pick, 80).split()) for _ in range(200)]
    for i in (3, 50, 90):
        texts[i][b"vilest"] += 1
    model = NearestExamples({}, texts, [i in (3, 50, 90) for i in range(200)], list(range(200)))
    assert model.score([*words(pick, 80).encode().split(), b"vilest"])[0] >= 0.3 > model.score(words(pick, 80).encode().split())[0]
    assert all(model.score([*t.elements()])[0] >= 0.3 for i, t in enumerate(texts) if i in (3, 50, 90))


def test_near_vectors_match_brute_force(spark):
    random_numbers = np.random.default_rng(2)
    x = random_numbers.normal(size=(60, 8))
    x = np.concatenate([x, x[:20] + random_numbers.normal(size=(20, 8)) * 0.25, x[:3]])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(90, None), (91, [0.0] * 8), (92, [None] + [1.0] * 7), (93, [float("nan")] * 8)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(len(x))] == (links.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(90, 94))
    assert all(got[int(a)].component_id == got[int(b)].component_id for a, b in np.argwhere(links))


def test_vectors_that_link_with_nothing_keep_their_rows(spark):
    a, b = [3.0, 4.0], [3.0, 4.1]
    odd = [(5, []), (6, [float("inf"), 1.0]), (7, [3.0, 4.0, 0.0]), (None, a), (None, None)]
    rows = [(2, a), (2, a), (1, b), (3, [-3.0, -4.0]), *odd]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    alone = [(i, 0, i, True) for i in (3, 5, 6, 7, None, None)]
    assert Counter(map(tuple, got)) == Counter([(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), *alone])
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_cover_tree_hangs_points_below_their_nearest_nodes():
    random_numbers = np.random.default_rng(5)
    x = random_numbers.normal(size=(12, 6))[random_numbers.integers(0, 12, 150)]
    x += random_numbers.normal(size=x.shape) * random_numbers.choice([0, 0.05, 0.2, 0.6], 150)[:, None]
    x /= np.linalg.norm(x, axis=1)[:, None]
    apart = np.linalg.norm(x[:, None] - x[None, :], axis=2)
    tree = CoverTree(x)
    assert len({len(nodes) for nodes, _, _ in tree.levels}) == 4
    above = np.array([0])
    for nodes, parents, _ in tree.levels:
        assert np.allclose(apart[nodes, above[parents]], apart[np.ix_(nodes, above)].min(axis=1), atol=1e-7)
        above = nodes
    owner = tree.leaf_parent
    for nodes, parents, cover in reversed(tree.levels):
        assert (apart[np.arange(len(x)), nodes[owner]] <= cover[owner] + 1e-7).all()
        owner = parents[owner]


@pytest.mark.parametrize("dimension", [2, 64, 1500])
def test_linked_points_at_the_very_edge(dimension):
    random_numbers = np.random.default_rng(6)
    a, aside = random_numbers.normal(size=(2, 300, dimension))
    a /= np.linalg.norm(a, axis=1)[:, None]
    aside -= (aside * a).sum(axis=1)[:, None] * a
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    cosines = 0.95 + np.tile([1e-9, -1e-9], 150)
    b = a * cosines[:, None] + aside * np.sqrt(1 - cosines**2)[:, None]
    rows, columns, links = linked_points(CoverTree(a), CoverTree(b), 0.95)
    found = {(int(rows[i]), int(columns[j])) for i, j in np.argwhere(links)}
    assert found == {(int(i), int(j)) for i, j in np.argwhere(a @ b.T >= 0.95)}
    assert {i for i in range(300) if (i, i) in found} == set(range(0, 300, 2))


def test_the_length_of_a_vector_is_not_summed_up_for_each_component(spark):
    units = unit_vectors(spark.createDataFrame([(1, [3.0, -4.0])], "vec_id long, v array<double>"))
    assert [tuple(r) for r in units.collect()] == [(1, 2, [0.6, -0.8])]
    plan = units._jdf.queryExecution().optimizedPlan().toString()
    # Within the division of a component only gathered values may stand.
    assert set(re.findall(r" / (?:SQRT\()?(\w+)", plan)) == {"lambda"}


def assert_near_duplicates(spark, texts):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (group[i], len(s)) for i, s in enumerate(sets)}
    return group


def test_near_duplicates_match_brute_force(spark, texts):
    assert_near_duplicates(spark, texts)


def test_near_duplicates_among_documents_of_one_template(spark, monkeypatch):
    monkeypatch.setattr("clicktally.llm.near_duplicates.CROWD", 3)
    pick = random.Random(8)
    template = words(pick, 90)
    texts = [f"{template} {words(pick, own)}" for own in [40] * 20 + [24] * 20]
    texts += [t.replace(t.split()[100], "changed", 1) for t in texts[::5]] + [f"{texts[3]} {words(pick, 12)}", None, "one"]
    group = assert_near_duplicates(spark, texts)
    assert len(set(group)) == len(texts) - 9


def test_texts_with_too_many_words_of_their_own_do_not_meet(spark):
    pick = random.Random(9)
    template, texts = words(pick, 120).split(), []
    for i in range(60):
        text = template.copy()
        for at in pick.sample(range(5, 115), 2 + i % 3):
            text[at] = f"own{i}x{at}"
        texts.append(" ".join(text))
    docs = table(spark, texts).select("doc_id", "text")
    met = _crowded_pairs(docs.selectExpr("doc_id", "doc_id AS part"), docs, 5, 85)
    # Two words changed in each of two texts: ten shingles of 116 are their own.
    assert {x % 3 for r in met.collect() for x in r} <= {0}


def test_mix_keeps_budgets(spark):
    sources = ["big"] * 300 + ["small"] * 30 + [None] * 30
    rows = mix_sources(table(spark, ["a b c d"] * 360, sources), evenness=1.0, max_repeats=3.0, block_tokens=40).collect()
    uses = {s: sum(r.source == s for r in rows) for s in set(sources)}
    assert abs(uses["small"] - 90) <= 1 and abs(uses[None] - 90) <= 1 and abs(uses["big"] - 180) <= 1
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)


def test_empty_table(spark):
    empty = table(spark, ["x"]).limit(0)
    results = [near_duplicates(empty), cut_repeated_bytes(empty), without_repeated_lines(empty), find_secrets(empty), mix_sources(empty)]
    assert [r.count() for r in results] == [0] * 5
