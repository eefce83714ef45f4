"""A plain-Python version of the hybrid recommender, written independently of the Spark code.

It reads the tables with pandas and follows the written rules one request at
a time; tests compare the Spark jobs with it on small tables.
"""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import regex

TOKEN = regex.compile(r"[\p{L}\p{Nd}_]{2,}")


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v


def valid_requests(root: str) -> dict[int, tuple[int, str]]:
    out = {}
    for r in load(root, "requests").itertuples(index=False):
        uid, q = clean(r.user_id), clean(r.query)
        if uid is None or uid <= 0:
            continue
        q = q.strip() if q is not None else None
        if not q:
            continue
        out[int(r.request_id)] = (int(uid), q)
    return out


def terms(text: str, stops: set[str]) -> list[str]:
    toks = [t for t in TOKEN.findall(text.lower()) if t not in stops]
    return toks + [a + " " + b for a, b in zip(toks, toks[1:])]


class Index:
    def __init__(self, root: str, stops: set[str], max_features: int = 5000):
        self.stops = stops
        movies = load(root, "movies")
        docs = {}
        for r in movies.itertuples(index=False):
            g = clean(r.genres) or ""
            docs[int(r.item_id)] = Counter(terms(r.title + " " + g.replace("|", " "), stops))
        total, df = Counter(), Counter()
        for c in docs.values():
            total.update(c)
            df.update(c.keys())
        vocab = sorted(total, key=lambda t: (-total[t], t))[:max_features]
        n = len(docs)
        self.idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
        self.vecs = {}
        for item, c in docs.items():
            w = {t: c[t] * self.idf[t] for t in c if t in self.idf}
            norm = math.sqrt(sum(x * x for x in w.values()))
            if norm > 0:
                self.vecs[item] = {t: x / norm for t, x in w.items()}

    def search(self, text: str, k: int) -> list[tuple[int, float]]:
        c = Counter(terms(text, self.stops))
        w = {t: c[t] * self.idf[t] for t in c if t in self.idf}
        norm = math.sqrt(sum(x * x for x in w.values()))
        if norm == 0:
            return []
        q = {t: x / norm for t, x in w.items()}
        scores = []
        for item, v in self.vecs.items():
            s = sum(q[t] * v[t] for t in q if t in v)
            if s > 0:
                scores.append((item, s))
        scores.sort(key=lambda p: (-round(p[1], 9), p[0]))
        return scores[:k]


def latest(root: str, stage: str, include_null: bool = False) -> dict[int, tuple]:
    best = {}
    for r in load(root, "model_replies").itertuples(index=False):
        if r.stage != stage or (clean(r.reply) is None and not include_null):
            continue
        text = clean(r.reply)
        key = (-pd.Timestamp(r.replied_at).value, text is None, text or "")
        rid = int(r.request_id)
        if rid not in best or key < best[rid][0]:
            best[rid] = (key, clean(r.reply), r.replied_at)
    return {k: (v[1], v[2]) for k, v in best.items()}


def parse_phrases(text: str):
    a, b = text.find("["), text.rfind("]")
    if a < 0 or b < a:
        return None
    try:
        v = json.loads(text[a:b + 1])
    except ValueError:
        return None
    if not isinstance(v, list) or not v:
        return None
    return [x if isinstance(x, str) else json.dumps(x, separators=(",", ":"), ensure_ascii=False) for x in v]


def expand(root: str) -> dict[int, tuple[list[str], bool]]:
    reps = latest(root, "expand")
    out = {}
    for rid, (uid, q) in valid_requests(root).items():
        ph = parse_phrases(reps[rid][0]) if rid in reps else None
        out[rid] = (ph, True) if ph is not None else ([q or "popular movies"], False)
    return out


def content(root: str, index: Index, k: int = 15) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for rid, (phrases, _) in expand(root).items():
        order, score = [], {}
        for ph in phrases:
            for item, s in index.search(ph, k):
                if item not in score:
                    order.append(item)
                score[item] = s
        out[rid] = [(i, score[i]) for i in order]
    return out


def pick_id(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) else None
    if isinstance(v, str):
        s = v.strip()
        body = s[1:] if s[:1] in "+-" else s
        return int(s) if body.isdigit() and body.isascii() else None
    return None


def parse_picks(text: str) -> list[tuple[int, int, str]]:
    a, b = text.find("{"), text.rfind("}")
    if a < 0 or b < a:
        return []
    try:
        v = json.loads(text[a:b + 1])
    except ValueError:
        return []
    recs = v.get("recommendations") if isinstance(v, dict) else None
    if not isinstance(recs, list):
        return []
    out = []
    for pos, rec in enumerate(recs):
        if not isinstance(rec, dict):
            continue
        item = pick_id(rec.get("movie_id"))
        if item is None:
            continue
        reason = rec.get("reason")
        reason = "" if reason is None else reason if isinstance(reason, str) else json.dumps(reason, separators=(",", ":"), ensure_ascii=False)
        out.append((pos, item, reason))
    return out


def merge(content_list: list[tuple[int, float]], collab: list[tuple[int, float]], k: int = 40):
    rows, seen = [], {}
    for item, s in content_list:
        seen[item] = len(rows)
        rows.append({"item_id": item, "source": "|content", "score": s, "rating": None})
    for item, rating in collab:
        if item in seen:
            r = rows[seen[item]]
            r["source"] += "|collab"
            if r["rating"] is None:
                r["rating"] = rating
        else:
            seen[item] = len(rows)
            rows.append({"item_id": item, "source": "|collab", "score": None, "rating": rating})
    order = sorted(range(len(rows)), key=lambda i: (rows[i]["rating"] is None, -round(rows[i]["rating"] or 0.0, 9), i))
    return [rows[i] for i in order[:k]]


def collab_lists(genre_rows: pd.DataFrame) -> dict[int, list[tuple[int, float]]]:
    out = defaultdict(list)
    for r in genre_rows.sort_values(["user_id", "rank"]).itertuples(index=False):
        out[int(r.user_id)].append((int(r.item_id), float(r.mean_rating)))
    return out
