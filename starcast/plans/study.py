"""The end-to-end study pipeline, from the two archive files to the results table."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.analysis.profile import validate_rating_sets
from starcast.factors.tuning import FactorSearch
from starcast.models.effects import TrainingSet
from starcast.models.evaluation import score, with_meets_target
from starcast.models.penalties import best_penalty, holdout_curves
from starcast.operators.frames import union_all
from starcast.operators.sampling import HOLDOUT_SHARE
from starcast.plans.evaluation import (
    FINAL_SEED,
    evaluate_effects_model,
    evaluate_factor_model,
)
from starcast.plans.exploration import write_exploration_report
from starcast.plans.leaderboard import compare_all_models
from starcast.plans.study_sets import StudySets, prepare_study_sets
from starcast.resuming import register_job_inputs, fingerprint
from starcast.session import run_concurrently
from starcast.storage import Folder


def run_study(
    ratings_path: str,
    movies_path: str,
    output: Folder,
    search: FactorSearch = FactorSearch(),
    share: Fraction | float = HOLDOUT_SHARE,
    seed: int = 1,
) -> DataFrame:
    """Split, check and explore an archive, compare six models on the test set, and validate the two most complex.

    Each stage writes to its own directory: ``sets``, ``exploration``, ``comparison``, ``final_factorization`` and
    ``final_effects``. A rerun with the same output skips completed stages and produces the same rows as an
    uninterrupted run. Writes and returns ``results`` as ``(step, model, scored_on, n_scored, rmse, meets_target)``.
    ``share`` and ``seed`` are the holdout fraction and random seed of the split.
    """
    fingerprints = {
        "ratings": fingerprint(output.spark, ratings_path),
        "movies": fingerprint(output.spark, movies_path),
    }
    register_job_inputs(
        output,
        {
            **fingerprints,
            "search": repr(search),
            "share": str(Fraction(str(share))),
            "seed": str(seed),
        },
    )
    (output / "sets").fill_once(
        partial(prepare_study_sets, ratings_path, movies_path, share=share, seed=seed)
    )
    sets = StudySets.open(output / "sets")
    stages = {
        "exploration": partial(_run_exploration, sets),
        "comparison": partial(compare_all_models, sets.train, sets.test, search=search),
        "final_factorization": partial(_validate_factor_model, sets, search),
        "final_effects": partial(_validate_effects_model, sets),
    }
    run_concurrently(
        output.spark,
        *(
            partial((output / name).fill_once, stage_fn)
            for name, stage_fn in stages.items()
        ),
    )

    def score_validation(step: int, model: str, stage: str) -> DataFrame:
        labels = {
            "step": F.lit(step),
            "model": F.lit(model),
            "scored_on": F.lit("validation"),
        }
        return score((output / stage).read("predictions")).withColumns(labels)

    score_dfs = [
        (output / "comparison").read("results").withColumn("scored_on", F.lit("test")),
        score_validation(7, "factorization", "final_factorization"),
        score_validation(8, "regularized_movie_user", "final_effects"),
    ]
    results_df = union_all(score_dfs).select(
        "step", "model", "scored_on", "n_scored", "rmse"
    )
    return output.write("results", with_meets_target(results_df).orderBy("step"))


def _run_exploration(sets: StudySets, folder: Folder) -> None:
    folder.write(
        "checks",
        validate_rating_sets(
            {"dev": sets.dev, "validation": sets.validation}, training="dev"
        ),
    )
    write_exploration_report(sets.dev, None, folder)


def _validate_factor_model(
    sets: StudySets, search: FactorSearch, folder: Folder
) -> None:
    evaluate_factor_model(
        TrainingSet(sets.dev), sets.validation, folder, search, FINAL_SEED
    )


def _validate_effects_model(sets: StudySets, folder: Folder) -> None:
    dev_set = TrainingSet(sets.dev)
    curve_df = folder.write(
        "curve", holdout_curves(dev_set, sets.validation).movie_user
    )
    evaluate_effects_model(
        dev_set.fit_effects(best_penalty(curve_df)), sets.validation, folder
    )
