"""Simple, unoptimized Python reference implementations used to verify the Spark jobs.

Each function mirrors one job, takes the tables as lists of rows and returns the result rows.
"""

from collections import defaultdict


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def deduplicate(rows, key):
    return list({key(row): row for row in rows}.values())


def ratio(numerator, denominator, default=None):
    return numerator / denominator if denominator else default


def is_correct(answer, correct_answer):
    return correct_answer is not None and answer == correct_answer
