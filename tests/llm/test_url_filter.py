from plantmart.llm.url_filter import UrlTerms, judge_pages, read_terms

RULES = [("org", "/", "block"), ("good.org", "/ok/", "allow")]


def test_terms_need_boundaries():
    terms = UrlTerms({"casino": 2, "free": 1, "win": 1, "ads": 1}, 2)
    urls = ["http://casino-win.com", "http://thecasinos.com", "http://free.com/free", "http://free.com/win/1", "http://uploads.com/window", None, "",
            "HTTP://CASINO.COM", "http://casino24.com"]
    assert terms.reject(urls) == [[True, False, False, True, False, False, False, True, True]]
    assert UrlTerms({}, 2).reject(["http://casino.com"]) == [[False]]


def test_vocabulary_covers_all_languages():
    terms = UrlTerms(read_terms(), 2)
    urls = ["https://a.de/Glücksspiel", "https://a.fr/gratuit/soldes", "https://a.es/tragamonedas?x", "https://a.es/barato", "https://a.com/" + "x/" * 100_000]
    assert terms.reject(urls) == [[True, True, True, False, False]]


def test_longest_rule_decides(spark):
    rows = [("http://A.Good.org/ok/x?q#f", "a.good.org", "/ok/x", "good.org/ok/", "allow"), ("https://good.org?x=/ok/", "good.org", "", None, "allow"),
            ("https://notgood.org/ok/", "notgood.org", "/ok/", "org/", "block"), ("org/ok/", "", "", None, "allow"), (None, "", "", None, "allow"),
            ("x://poker.com/a\nb", "poker.com", "/a\nb", None, "block"), ("://", "", "", None, "allow")]
    pages = spark.createDataFrame([(r[0], "kept") for r in rows] * 2, "url string, rejected string")
    found = judge_pages(pages, RULES).collect()
    assert sorted(map(repr, (tuple(r[c] for c in ("url", "host", "path", "rule", "verdict")) for r in found))) == sorted(map(repr, rows * 2))
    assert judge_pages(pages.limit(0), RULES).count() == 0
    assert {r.rule for r in judge_pages(pages, []).collect()} == {None}
