"""A converter crash or timeout fails only the file that caused it. All uploads are synthetic."""

import os
import signal
import time
from contextlib import closing
from functools import partial

import pytest

from quizmill.operators.conversion import Converted, NamedConverter
from quizmill.operators.isolation import Aborted, Isolated
from quizmill.plans.preparation import convert_source_files
from tests.support import (
    assert_same_rows,
    write_file_tree,
    append_log_line,
    count_log_lines,
    read_bank_table,
)


def crashing_converter(log, content):
    append_log_line(log, content.decode())
    if content == b"crash":
        os.kill(os.getpid(), signal.SIGKILL)
    if content == b"stall":
        time.sleep(600)
    if content == b"torn":
        raise ValueError("unreadable scan")
    return Converted(content.decode().upper(), {"1.png": content})


def make_leaky_function():
    """Build a function that returns its PID but exits on the third call, regardless of input."""
    calls = []

    def get_pid_or_exit(argument):
        calls.append(argument)
        return os._exit(3) if len(calls) == 3 else os.getpid()

    return get_pid_or_exit


def test_subprocess_is_reused_until_it_exits_then_input_is_retried():
    with closing(Isolated(make_leaky_function, 30)) as runner:
        first_pid, second_pid, third_pid = map(runner, range(3))
    assert os.getpid() != first_pid == second_pid != third_pid
    with pytest.raises(ProcessLookupError):
        os.kill(third_pid, 0)


def test_timeout_is_per_call_and_excludes_initialization():
    with closing(Isolated(lambda: time.sleep(1.5) or time.sleep, 1)) as runner:
        assert [runner(0.4) for _ in range(3)] == [None] * 3
        with pytest.raises(Aborted, match="more than 1 seconds"):
            runner(600)


@pytest.mark.parametrize(
    "factory, message",
    [(lambda: {}["weights"], "KeyError"), (lambda: os._exit(4), "exit code 4")],
)
def test_factory_failure_is_not_attributed_to_input(factory, message):
    with pytest.raises(RuntimeError, match=message):
        Isolated(factory, 30)(b"fine")


def test_crash_or_timeout_fails_one_upload_and_is_skipped_on_rerun(
    spark, tmp_path, bank_dir
):
    log = tmp_path / "calls"
    names = ["crash", "stall", "torn", *(f"fine{n}" for n in range(12))]
    root = write_file_tree(
        tmp_path / "uploads", {f"{name}.pdf": name.encode() for name in names}
    )
    converter = NamedConverter(
        lambda: partial(crashing_converter, log), "fragile", "1", seconds_per_file=3
    )
    expected = [
        ("crash.pdf", "failed", None, "the converter crashed with signal 9"),
        ("stall.pdf", "failed", None, "the converter took more than 3 seconds"),
        ("torn.pdf", "failed", None, "ValueError: unreadable scan"),
        *((f"{name}.pdf", "converted", name.upper(), None) for name in names[3:]),
    ]
    assert_same_rows(
        convert_source_files(spark, root, bank_dir, converter).drop("stem"), expected
    )
    call_counts = count_log_lines(log)
    assert (
        all(call_counts[name] == 1 for name in names[1:]) and call_counts["crash"] <= 2
    )
    assert (
        read_bank_table(spark, bank_dir, "converted")
        .filter("figures['1.png'] IS NOT NULL")
        .count()
        == 12
    )

    assert_same_rows(
        convert_source_files(spark, root, bank_dir, converter).drop("stem"), expected
    )
    assert count_log_lines(log) == call_counts
