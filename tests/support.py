"""Helpers for building small tables and comparing results."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens.sources.schemas import SCHEMAS, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a specific point."""


def stop(*arguments):
    raise SimulatedCrash


def build_arrow_table(table_name, rows):
    """Build a source table from tuples in column order. Omitted trailing columns are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, table_name, rows):
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), to_ddl(SCHEMAS[table_name])
    )


def write_tables(output_dir, rows_by_table, base_dir=None):
    """Write all source tables as Parquet, appending the rows to those from ``base_dir`` if set."""
    for table_name in SCHEMAS:
        arrow_table = build_arrow_table(table_name, rows_by_table.get(table_name, []))
        if base_dir:
            base_table = pq.read_table(f"{base_dir}/{table_name}.parquet")
            arrow_table = pa.concat_tables(
                [base_table.cast(arrow_table.schema), arrow_table]
            )
        pq.write_table(arrow_table, f"{output_dir}/{table_name}.parquet")
    return str(output_dir)


def collect_records(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query on the tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dictionaries match within a float tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            str(value) for name, value in row.items() if name not in float_columns
        ]
        return exact_values, [
            round(row[name] or 0, 6) for name in sorted(float_columns)
        ]

    def values_match(actual_value, expected_value):
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        return actual_value == expected_value

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def compute_pairwise_auc(scores, targets):
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly, ties as half."""
    scores = np.asarray(scores)
    targets = np.asarray(targets)
    return (
        np.sign(scores[targets == 1][:, None] - scores[targets == 0]).mean() + 1
    ) / 2


def fit_logistic_newton(features, targets, penalty=0.0):
    """Fit logistic regression coefficients by Newton's method; the unpenalised intercept is last."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([penalty] * features.shape[1] + [0.0])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T * (probs * (1 - probs)) @ design + ridge
        beta -= np.linalg.solve(hessian, design.T @ (probs - targets) + ridge @ beta)
    return beta


def compute_platt_metrics(risks, targets):
    """Return the Platt scaling slope and intercept, and Brier scores before and after scaling."""
    n_positive = (targets == 1).sum()
    n_negative = (targets == 0).sum()
    smoothed_targets = np.where(
        targets, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope, intercept = fit_logistic_newton(risks[:, None], smoothed_targets)
    calibrated = 1 / (1 + np.exp(-slope * risks - intercept))
    return [
        slope,
        intercept,
        *[((probs - targets) ** 2).mean() for probs in (risks, calibrated)],
    ]


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]
