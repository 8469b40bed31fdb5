import re
import time

from pyspark.sql import functions as F

from adpulse.llm import privacy

FORMS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]

#: Made-up addresses and numbers, and look-alikes.
TEXTS = [
    "é a.b@c.de%f@g.hi @x.y a@b a@b.c.d@e.f ..@-.-",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3 1.2.3.00000000000000000300",
    "4111 1111 1111 1111, 4111111111111112 and 4111-1111-1111-1111- 12345678901234567890123",
    "+1 (555) 010-9999. +12 3 +49 30 1234567) + 1 ++44 20 7946 0000",
    "x@y.z+1 555 010 9999@a.b",
    "",
    None,
]


def plain(text):
    """Every match of the four forms that passes its check, by the standard search."""
    found = []
    for kind, form in enumerate(FORMS):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if (
                kind == 0
                or (kind == 1 and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == 2 and 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0)
                or (kind == 3 and 9 <= len(digits) <= 15)
            ):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_forms_equal_a_plain_search(spark, texts):
    docs = spark.createDataFrame(list(enumerate(TEXTS + texts)), "doc_id long, text string").withColumn("private", F.lit("clash"))
    rows = privacy.find_private(docs.union(docs.limit(3))).collect()
    assert len(rows) == docs.count() + 3
    for r in rows:
        assert [(s.start, s.order, s.end) for s in r.private] == plain(r.text), r.text
    assert privacy.find_private(docs.limit(0)).count() == 0


def test_long_runs_take_time_in_proportion():
    start = time.time()
    for run in ("a", "1", "1.", "a.", "+1", "@", "1 ", "a@b.c "):
        privacy.mentions(run * 300_000 if run != "a@b.c " else run * 20_000)
    assert time.time() - start < 60


def linked_documents(spark):
    """Made up: Ada Quill always stands beside one address; "write" and "the" stand everywhere."""
    fillers = ["spring", "autumn", "winter", "summer", "monday", "friday"]
    rows = [f"In {f} write to Ada Quill at aq17@example.com about the {f} fair" for f in fillers]
    rows += [f"Last {f} the guests write letters home" for f in fillers * 20]
    rows += ["Ask QUILL. Her address is aq17@example.com", "Ada is a language", None, ""]
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")


def test_words_that_disclose_an_address_are_marked(spark):
    marked = {}
    for r in privacy.find_private(linked_documents(spark)).collect():
        marked[r.doc_id] = {r.text[s.start : s.end] for s in r.private if s.kind == privacy.LINKED}
    assert marked[0] >= {"Ada", "Quill"} and not marked[0] & {"write", "the", "spring"}
    assert marked[126] == {"QUILL"}
    assert not any(marked[i] for i in (*range(6, 126), 127, 128, 129))  # nobody's address stands there


def test_sanitised_texts(spark):
    rows = {r.doc_id: r.text for r in privacy.sanitised(linked_documents(spark)).collect()}
    assert "Quill" not in rows[0] and "aq17" not in rows[0] and "[name]" in rows[0] and "[email]" in rows[0]
    assert rows[10] == "Last monday the guests write letters home" and rows[128] is None and rows[129] == ""
