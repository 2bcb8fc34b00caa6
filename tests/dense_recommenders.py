"""Brute-force, dense-matrix reference implementations of both recommenders for small tables."""

import math

import numpy as np
import pandas as pd

from cohortlens.domain import RESULT_LEVELS


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms >= 1e-9)


class DenseRecommenders:
    """Content-based and collaborative recommenders fitted on pandas enrolment and course data."""

    def __init__(self, enrolments, courses):
        level = enrolments.final_result.map(RESULT_LEVELS)
        module = enrolments.code_module
        self.passes = (
            pd.crosstab(enrolments.id_student, module, level >= 2, aggfunc="sum") > 0
        )
        self.modules = self.passes.columns
        self.struggling = ~(level.groupby(enrolments.id_student).mean() >= 1.5)

        pass_rate, distinction_rate, withdrawal_rate = (
            outcome.groupby(module).mean()
            for outcome in (level >= 2, level == 3, level == 0)
        )
        workload = enrolments.groupby(module)[
            ["num_of_prev_attempts", "studied_credits"]
        ].mean()
        lengths = courses.groupby("code_module").module_presentation_length.mean()
        features = [
            pass_rate,
            distinction_rate,
            withdrawal_rate,
            module.value_counts(),
            workload,
            lengths,
        ]
        profile = pd.concat(features, axis=1).loc[self.modules].fillna(0)
        self.hard = pass_rate.values < 0.45

        rank = min(4, min(self.passes.shape) - 1)
        _, singular_values, vt = np.linalg.svd(
            self.passes.values * 1.0, full_matrices=False
        )
        self.singular_values = singular_values[:rank]
        self.vectors = {
            "content": ((profile - profile.mean()) / profile.std(ddof=0))
            .fillna(0)
            .values,
            "collaborative": vt[:rank].T,
        }
        self.fallback = {
            "content": (0.6 * pass_rate - 0.4 * withdrawal_rate).values,
            "collaborative": self.passes.values.mean(axis=0),
        }

    def passed(self, student):
        return (
            list(self.modules[self.passes.loc[student]])
            if student in self.passes.index
            else []
        )

    def scores(self, method, student, history=None):
        """Return the raw score of each module, or None for a cold start."""
        vectors = self.vectors[method]
        if method == "collaborative":
            mask = self.modules.isin(self.passed(student))
            return mask @ vectors @ vectors.T if student in self.passes.index else None
        mask = self.modules.isin(self.passed(student) if history is None else history)
        return (
            normalize_rows(vectors) @ normalize_rows(mask @ vectors / mask.sum())
            if mask.any()
            else None
        )

    def recommend(self, method, student, size=3, exclude=None, history=None):
        """Return up to ``size`` ranked recommendations for one student."""
        scores = self.scores(method, student, history)
        allowed = ~self.modules.isin(exclude or [])
        eligible = allowed & ~(self.hard & self.struggling.get(student, False))
        is_cold_start = scores is None or not eligible.any()
        if is_cold_start:
            scores, eligible = self.fallback[method], allowed
        order = np.argsort(-scores.round(9), kind="stable")
        top_k = order[eligible[order]][: max(size, 0)]

        unit_vectors = normalize_rows(self.vectors[method][top_k]) * (not is_cold_start)
        higher_ranked = np.tri(len(top_k), k=-1, dtype=bool)
        max_similarity = (unit_vectors @ unit_vectors.T).max(
            axis=1, where=higher_ranked, initial=-1
        )
        max_similarity[:1] = 0
        adjusted_scores = (scores[top_k] * (1 - 0.3 * max_similarity)).round(4)
        label = "cold_start" if is_cold_start else method
        return [
            {"rec_rank": rank, "code_module": module, "score": score, "method": label}
            for rank, (module, score) in enumerate(
                zip(self.modules[top_k], adjusted_scores), start=1
            )
        ]

    def hit_ranks(self, method, student, relevant, exclude, history):
        recommendations = self.recommend(method, student, 3, exclude, history)
        return [
            row["rec_rank"] for row in recommendations if row["code_module"] in relevant
        ]

    def quality(self, cases):
        """Evaluate both recommenders on (student, relevant, exclude, history) cases."""
        rows = []
        for method in self.vectors:
            ndcg_scores = [
                ndcg(self.hit_ranks(method, *case), len(case[1])) for case in cases
            ]
            hits = int(np.count_nonzero(ndcg_scores))
            rows.append(
                {
                    "recommender": method,
                    "evaluated_students": len(cases),
                    "hits": hits,
                    "hit_rate": hits / len(cases),
                    "mean_ndcg": np.mean(ndcg_scores),
                }
            )
        return rows


def ndcg(hit_ranks, relevant_count):
    def dcg(ranks):
        return sum(1 / math.log2(rank + 1) for rank in ranks)

    return dcg(hit_ranks) / dcg(range(1, min(3, relevant_count) + 1))
