"""The licence scan against every possible passage, and on a very long text."""

import random
import re

from playlens.llm.licences import known_templates, scan_licences


def _pairs(text):
    words = re.findall(r"[a-z0-9]+", text.lower())
    return list(zip(words, words[1:]))


def _best(text, template):
    """The highest Dice coefficient of any passage with the template."""
    pairs, wanted = _pairs(text), set(_pairs(template))
    return max((2 * len(wanted & set(pairs[i:j])) / (len(wanted) + len(set(pairs[i:j])))
                for i in range(len(pairs)) for j in range(i + 1, len(pairs) + 1)), default=0)


def test_best_passage_equals_trying_all(spark):
    chance = random.Random(4)
    template = "you may use copy and share this made up work for free"
    docs = []
    for i in range(150):  # made-up notices with words lost, doubled or added
        words = [w for w in template.split() for _ in range(chance.choice([1] * 12 + [0, 2]))]
        for _ in range(chance.randint(0, 3)):
            words.insert(chance.randint(0, len(words)), chance.choice(["or", "use", "this"]))
        docs.append((i, " ".join(chance.choices(template.split(), k=5) + words + ["made", "up"])))
    docs += [(900, None), (901, ""), (902, "work")]
    got = {}
    for r in scan_licences(spark.createDataFrame(docs, "doc_id BIGINT, text STRING"), [("X", template)]).collect():
        got[r.doc_id] = max(got.get(r.doc_id, 0), round(r.similarity, 9))
    expected = {i: round(_best(t or "", template), 9) for i, t in docs}
    assert got == {i: s for i, s in expected.items() if s >= 0.8}
    assert 20 < len(got) < 150


def test_licence_in_a_very_long_text(spark):
    texts = {name: text for name, text in known_templates() if len(text) > 1000}
    filler = random.Random(3).choices(texts["CC-BY-4.0"].split(), k=250_000)
    text = " ".join(filler) + "\n" + texts["GPL-3.0"]
    found = scan_licences(spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING")).collect()
    # The passage may take in a few of the words before it.
    assert [r.licence for r in found] == ["GPL-3.0"] and found[0].similarity > 0.99
