"""Page verdicts against rules and ranks worked out in plain Python."""

import random
import re

from snapdiff.llm import urls
from snapdiff.llm.urls import Rule

RULES = [Rule("allow", "com"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/"), Rule("block", "net", "/es/")]
SCHEMA = "page_id bigint, url string, html string, host string, rank string"


def plain_rule(host, path):
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fit, key=lambda r: len(r.host + r.path), default=None)


def plain_ranks(seeds, links, rounds=20):
    """{host: rank} of one kind, links as (from, to)."""
    total = sum(seeds.values())
    start = {h: urls.WHOLE * 15 // 100 * w // total for h, w in seeds.items() if w}
    ranks = dict(start)
    for _ in range(rounds):
        new = dict(start)
        for a, b in links:
            if a in ranks:
                new[b] = new.get(b, 0) + ranks[a] * 85 // (100 * sum(x == a for x, _ in links))
        ranks = new
    return ranks


def test_verdicts_equal_plain_python(spark):
    # Made-up hosts and pages; a third of all pages lie on one host.
    r = random.Random(9)
    hosts = ["a.com", "shop.com", "www.shop.com", "x.www.shop.com", "notshop.com", "b.net", "c.net", "d.org", "e.org", "f.org", "lone.org", "com"]
    data = []
    for i in range(300):
        host = r.choice([*hosts, *["c.net"] * 6])
        to = r.choices(hosts[:10], k=r.randint(0, 2))
        html = "".join(r.choice(["<a href='http://{}/x'>", '<p><A class=q HREF="//{}?u">', "<a href=https://{}>", "<a href='/local'>"]).format(t.upper()) for t in to)
        data.append((i, f"{r.choice(['http', 'HTTPS'])}://{r.choice([host, host.upper()])}{r.choice(['', '/', '/en/1', '/es/2', '/en', '?q=://z/es/', '#top'])}", html if host != "lone.org" else "", "x", "y"))
    odd = [(None, None, None, "x", "y"), (901, "", "", "x", "y"), (902, "no address", None, "x", "y"), (903, "://É.COM/ES/\n/?", "", "x", "y"), data[0]]
    got = {(g.page_id, g.host, g.path, g.rule, g.verdict, g.trust, g.distrust) for g in urls.judge_urls(spark.createDataFrame([*data, *odd], SCHEMA), RULES).collect()}

    found, links = [], set()
    for page_id, url, html, *_ in [*data, *odd]:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        before = re.split("[?#]", rest)[0]
        host, slash, path = before.partition("/")
        host = "".join(c.lower() if c.isascii() else c for c in host)
        found.append((page_id, host, slash + path, plain_rule(host, slash + path)))
        links |= {(host, t.lower()) for t in re.findall(r"//([A-Za-z.]+)", html or "") if t.lower() != host}
    seeds = {v: {} for v in ("allow", "block")}
    for host in {h for _, h, _, _ in found if h}:
        own = [rule for _, h, _, rule in found if h == host]
        for v in seeds:
            seeds[v][host] = sum(rule is not None and rule.verdict == v for rule in own) * 1000 // len(own)
    trust, distrust = plain_ranks(seeds["allow"], links), plain_ranks(seeds["block"], {(b, a) for a, b in links})
    want = set()
    for page_id, host, path, rule in found:
        t, d = trust.get(host, 0), distrust.get(host, 0)
        verdict = rule.verdict if rule else "block" if 100 * d > 50 * (t + d) else "allow"
        want.add((page_id, host, path, rule and rule.host + rule.path, verdict, t, d))
    assert got == want
    assert {v for _, _, _, rule, v, _, _ in got if rule is None} == {"allow", "block"}


def test_sites_that_link_to_blocked_ones_are_blocked(spark):
    # Made-up sites: a farm links to a blocked shop, a blog is linked from an allowed site.
    pages = [(1, "http://good.com/", "<a href='http://blog.org/'>"), (2, "http://blog.org/", ""), (3, "http://bad.net/es/", ""), (4, "http://farm.org/", "<a href='http://bad.net/'>"), (5, "http://far.org/", "<a href='http://farm.org/'>"), (6, "http://alone.org/", None)]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string"), RULES).collect()
    assert {g.page_id: g.verdict for g in got} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "block", 6: "allow"}


def test_empty_table(spark):
    assert urls.judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
