"""Adapter for a language model hosted behind a chat-completions HTTP endpoint."""

import base64
import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from quizmill.operators.inference import ModelCallError, Client, Model, Request


@dataclass(frozen=True)
class HostedModel(Model):
    """Posts each prompt and its images to ``url`` and returns the first choice's text.

    The API key is read on the executors from the environment variable named by ``key_variable``, so
    it is never serialised into a task or logged. HTTP error messages include the status code, which
    the retry policy relies on. Each request's key is sent as the Idempotency-Key header.
    """

    url: str
    name: str
    key_variable: str = "QUIZMILL_API_KEY"
    timeout_seconds: float = 300
    send: Callable = urllib.request.urlopen

    def connect(self) -> Client:
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        return partial(self._ask, headers)

    def _ask(self, headers: dict[str, str], request: Request) -> str | None:
        parts = [{"type": "text", "text": request.prompt}]
        for image in request.images:
            data_url = f"data:{image['mime_type']};base64,{base64.b64encode(image['data']).decode()}"
            parts.append({"type": "image_url", "image_url": {"url": data_url}})
        body = {"model": self.name, "messages": [{"role": "user", "content": parts}]}
        idempotency_header = {"Idempotency-Key": request.key} if request.key else {}
        http_request = urllib.request.Request(
            self.url, json.dumps(body).encode(), headers | idempotency_header
        )
        try:
            with self.send(http_request, timeout=self.timeout_seconds) as response:
                text = response.read().decode(errors="replace")
        except urllib.error.HTTPError as exc:
            retry_after = exc.headers.get("Retry-After", "")
            retry_hint = f", retry in {retry_after}s" if retry_after.isdecimal() else ""
            detail = exc.read().decode(errors="replace")
            raise ModelCallError(
                f"{exc.code} {exc.reason}{retry_hint}: {detail}"
            ) from exc
        try:
            return json.loads(text)["choices"][0]["message"]["content"]
        except (ValueError, LookupError, TypeError) as exc:
            raise ModelCallError("the endpoint sent no completion", text) from exc
