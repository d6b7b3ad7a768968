"""Plain-Python statement of the audience rules, used to check the Spark jobs."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

KINDS = ["clicks", "actions", "tapActions"]


def load_profiles(base_dir: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/profiles.parquet").to_pylist()


def key(profile: dict) -> str:
    return "unknown" if profile["userId"] is None else str(profile["userId"])


def fold(activities) -> tuple[int | None, list[int]]:
    last, gender, ads = 0, None, []
    for element in activities or []:
        if element is None or element["impression"] is None:
            continue
        imp = element["impression"]
        ts = imp["timeStampInSeconds"] or 0
        if (ts > last and imp["gender"] is not None) or imp["extGender"] is not None:
            gender = imp["gender"] if imp["gender"] is not None else imp["extGender"]
            if imp["adId"] is not None:
                ads.insert(0, imp["adId"])
            last = ts
    return gender, ads


def demographic(demographics) -> int | None:
    best_ts, gender = 0, None
    for d in demographics or []:
        if d is None or d["genderId"] is None:
            continue
        ts = d["lastModifiedTimeInSeconds"] or 0
        if ts > best_ts:
            best_ts, gender = ts, d["genderId"]
    return gender


def summary(profile: dict) -> tuple[str, str, list[int]]:
    folds = [fold(profile[k]) for k in KINDS]
    genders = [demographic(profile["demographics"])] + [g for g, _ in folds]
    known = next((g for g in genders if g is not None), None)
    ads = [a for _, ad_list in folds for a in ad_list]
    return key(profile), "unknown" if known is None else str(known), ads


def histories(profiles: list[dict]) -> list[tuple[str, str, list[int]]]:
    return [s for s in map(summary, profiles) if s[1] != "unknown" and s[2]]


def chi_square(docs: list[tuple[str, list[str]]], min_support: int) -> dict[str, float]:
    elements = Counter()
    cells = Counter()
    sizes = Counter()
    for label, tokens in docs:
        sizes[label] += 1
        elements[label] += 1
        for t in tokens:
            elements[t] += 1
            cells[(t, label)] += 1
    n = sum(len(tokens) + 1 for _, tokens in docs)
    scores = {}
    for term in {t for t, _ in cells if t != ""}:
        t = elements[term]
        if t <= min_support:
            continue
        total = 0.0
        for c, a in sorted((c, cells.get((term, label), 0)) for label, c in sizes.items()):
            denom = c * (n - c) * t * (n - t)
            total += 0.0 if denom == 0 else n * (a * n - c * t) ** 2 / denom
        scores[term] = total
    return scores


def vocabulary(scores: dict[str, float], size: int) -> dict[str, int]:
    ranked = sorted(scores.items(), key=lambda item: (-item[1], item[0].encode("utf-8")))[:size]
    return {term: i + 1 for i, (term, _) in enumerate(ranked)}
