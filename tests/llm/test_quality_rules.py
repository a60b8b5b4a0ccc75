import re

from hypothesis import given
from hypothesis import strategies as st

from blazeline.llm import quality


def brute_force(text):
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    dup = sum(bool(re.search("[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), dup, len(inside))


@given(st.text(alphabet="ab# \n\t é\x1c", max_size=60))
def test_measures_match_a_direct_count(text):
    assert quality.measure_text(text)[:5] == brute_force(text)


def documents(spark):
    # Invented texts: plain ones, one full of symbols, one of shouting, and odd rows.
    plain = [" ".join(f"w{(i * 7 + k * k) % 997}x{k}" for k in range(60)) for i in range(300)]
    rows = [(i, t, "en", "a", 1) for i, t in enumerate(plain)]
    rows += [(900, plain[0].replace(" ", "## "), "en", "a", 1), (901, plain[1].upper(), "en", "a", 1),
             (902, None, "en", None, 1), (903, "", None, "a", 1), (904, "one " * 80, "en", "a", None),
             (905, plain[2], None, None, 1), (905, plain[2], None, None, 1), (None, plain[3], "de", "b", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")


def test_outliers_of_a_group_go_and_ordinary_documents_stay(spark):
    docs = documents(spark)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None and i < 900) == list(range(300))
    assert sorted(i for i in ids if i is not None and i >= 900) == [905, 905] and ids.count(None) == 1


def test_empty_table(spark):
    assert quality.keep_good_documents(documents(spark).limit(0)).count() == 0
