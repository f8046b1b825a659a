from collections import Counter
from math import isclose, log

from harmonia.llm.url_filter import UNWANTED, WordSplitter, judge, page_verdicts

LONGEST_FIRST = [("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("net", "/", "block")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("#")[0].split("?")[0]
    for domain, prefix, verdict in LONGEST_FIRST:
        if ("." + host).endswith("." + domain) and path.startswith(prefix):
            return host, path, (domain + prefix, verdict)
    return host, path, None


def test_rules_and_model(spark, tmp_path):
    urls = [None, "", "no scheme.net/", "http://EXAMPLE.Net/en/x?y#z", "http://a.example.net/de/", "https://bnet/", "x://net", "x://net/",
            "http://example.com/de", "http://w.example.com/de/1", "http://q.org/fr/?a=/", "http://q.org/frx", "a://b://c.net/",
            "http://É.org#x/y", "http://x.org?u=http://net/"]
    words = "garden river music house winter summer paper stone".split()
    for a in words:
        urls += [f"http://{a}{b}.example.org/en/{b}" for b in words]
        urls += [f"http://casino{a}win.example.org/en/", f"http://cheappills{a}.example.com/en/", "http://cheapwin.example.com/en/"]
    text = " ".join([*words, "cheap", "win", "lucky", "pills", "casino"] * 3)
    rows = [(n, u, text if n % 3 else None) for n, u in enumerate(urls)]
    spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as host", "'y' as rule").write.parquet(
        f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: r for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for n, url, _ in rows:
        host, path, rule = plain(url)
        assert (got[n]["host"], got[n]["path"]) == (host, path), url
        assert got[n]["rule"] == (rule and rule[0])
        if rule:
            assert got[n]["verdict"] == rule[1]
        elif n > 14:
            assert got[n]["verdict"] == ("block" if "win" in host.replace("winter", "") or "pills" in host else "allow"), url
    assert got[0]["verdict"] == "allow"


def test_likeliest_split():
    splitter = WordSplitter({"cheap": 5, "pills": 5, "pill": 2, "heap": 9, "spill": 1})
    assert splitter.split("cheappills") == ["cheap", "pills"]
    assert splitter.split("") == []
    assert "".join(splitter.split("xcheap?")) == "xcheap?"


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert page_verdicts(spark, str(tmp_path)).count() == 0


def plain_scores(addresses, texts):
    """Log-odds of each (host, path) by the same model in plain Python, for texts of plain words."""
    counts = Counter(w for text in texts for w in text.split())
    splitter = WordSplitter({w: max(1, counts[w]) for w in {*counts, *UNWANTED}})

    def tokens(host, path):
        runs = [("host", r) for r in host.rpartition(".")[0].replace(".", " ").split()] + [("path", r) for r in path.replace("/", " ").split()]
        return [f"{kind}:{w}" for kind, run in runs for w in splitter.split(run)]

    words = {}
    for host, path in addresses:
        words.setdefault(host, set()).update(tokens(host, path))
    bad = {h for h, found in words.items() if any(f"host:{w}" in found for w in UNWANTED)}
    seen = [Counter(t for h, found in words.items() if (h in bad) == unwanted for t in found) for unwanted in (False, True)]
    good_sum, bad_sum = (sum(c.values()) for c in seen)

    def weight(t):
        share = (seen[0][t] + seen[1][t]) / (good_sum + bad_sum)
        return log((seen[1][t] + share) / (bad_sum + 1)) - log((seen[0][t] + share) / (good_sum + 1))

    prior = log((len(bad) + 1) / (len(words) - len(bad) + 1))
    return {a: prior + sum(map(weight, tokens(*a))) for a in addresses}


def test_rare_words_count_among_very_many(spark):
    """More than 60,000 different words; the rarest of them still decide."""
    def word(n):
        return "".join(chr(97 + n // 26 ** k % 26) for k in range(4)) + "q"

    texts = [" ".join(word(n) for n in range(at, at + 1000)) for at in range(0, 60_000, 1000)] * 2 + ["zephyrs lucky"]
    addresses = [(f"{word(n)}{word(n + 7)}.example.org", f"/{word(n)}/x") for n in range(0, 60_000, 150)]
    addresses += [("luckyviagra.example.org", "/zephyrs"), ("luckyzephyrs.example.org", "/lucky"), ("a" * 3000 + ".org", "/" + "b" * 20_000)]
    rows = [(n, f"http://{h}{p}", texts[n] if n < len(texts) else None) for n, (h, p) in enumerate(addresses)]
    got = {(r["host"], r["path"]): r for r in judge(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = plain_scores(addresses, texts)
    assert got.keys() == expected.keys()
    assert all(isclose(got[a]["score"], expected[a], abs_tol=1e-4) for a in expected)
    assert got["luckyviagra.example.org", "/zephyrs"]["verdict"] == "block"
