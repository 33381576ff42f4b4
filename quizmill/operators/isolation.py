"""Call a function in a process of its own, so that an input which crashes or stalls it fails alone.

Native parsers abort or loop on some damaged files. Inside a task that would fail every attempt of
the task, and with it the job, each time the job is started.
"""

import faulthandler
import subprocess
import sys
from collections.abc import Callable
from functools import partial
from multiprocessing.connection import Connection, Pipe
from typing import Any

from pyspark import cloudpickle

Factory = Callable[[], Callable[[Any], Any]]

# The new process gets the task's import path and then its work, as this library may not be on it.
_BOOTSTRAP_SCRIPT = """
import sys
from multiprocessing.connection import Connection
task = Connection(int(sys.argv[1]))
sys.path[:] = task.recv()
task.recv()(task)
"""


class Aborted(Exception):
    """A call ended its process or ran out of time."""


def _run_worker_loop(factory: Factory, seconds: float, task: Connection) -> None:
    try:
        function = factory()
    except Exception as failure:
        task.send(f"{type(failure).__name__}: {failure}")
        raise
    task.send(None)
    while True:
        try:
            argument = task.recv()
        except EOFError:
            return
        # Ends a stalled process whose task has been killed and so cannot end it.
        faulthandler.dump_traceback_later(2 * seconds, exit=True)
        result = function(argument)
        faulthandler.cancel_dump_traceback_later()
        task.send(result)


class Isolated:
    """The function that ``factory`` returns, in a process that is kept until a call is aborted.

    Each call may take ``seconds``. The factory has no limit, and its failure is no fault of the
    input, so it raises RuntimeError instead of :class:`Aborted`.
    """

    def __init__(self, factory: Factory, seconds: float):
        self._work = cloudpickle.dumps(partial(_run_worker_loop, factory, seconds))
        self._seconds = seconds
        self._process: subprocess.Popen | None = None

    def __call__(self, argument: Any) -> Any:
        if is_fresh := self._process is None:
            self._start()
        try:
            self._pipe.send(argument)
            if self._pipe.poll(self._seconds):
                return self._pipe.recv()
        except (EOFError, OSError):
            ending = self.close()
            if is_fresh:
                raise Aborted(f"crashed with {ending}") from None
            # Earlier calls may have used up its memory, so only a fresh process can tell.
            return self(argument)
        self.close()
        raise Aborted(f"took more than {self._seconds:g} seconds")

    def close(self) -> str | None:
        """End the process, if there is one, and say how it ended."""
        process, self._process = self._process, None
        if process is None:
            return None
        self._pipe.close()
        process.kill()
        code = process.wait()
        return f"signal {-code}" if code < 0 else f"exit code {code}"

    def _start(self) -> None:
        self._pipe, theirs = Pipe()
        with theirs:
            command = [sys.executable, "-c", _BOOTSTRAP_SCRIPT, str(theirs.fileno())]
            self._process = subprocess.Popen(
                command, stdin=subprocess.DEVNULL, pass_fds=[theirs.fileno()]
            )
        try:
            self._pipe.send(sys.path)
            self._pipe.send_bytes(self._work)
            failure = self._pipe.recv()
        except (EOFError, OSError):
            failure = self.close()
        if failure:
            self.close()
            raise RuntimeError(f"the isolated process could not start: {failure}")
