"""Stub ``urllib`` handlers for the feed service, so tests need no network access."""

import http.client
import io
import json
import urllib.request
import urllib.response
import uuid
from collections.abc import Sequence
from pathlib import Path
from types import SimpleNamespace


def opener(log_dir: Path, statuses: Sequence[int | None] = ()):
    """Return a factory for stub openers that log each request to a file.

    Requests with the same endpoint and start date receive ``statuses`` in order, then HTTP 200.
    A status of None simulates a timeout.
    """

    class StubHandler(urllib.request.HTTPHandler):
        def http_open(self, request):
            payload = json.loads(request.data)
            entry = {
                "line": f"{request.get_method()} {request.full_url}",
                "payload": payload,
                "authorization": request.get_header("Authorization"),
                "timeout": request.timeout,
            }
            request_key = f"{request.selector[1:]}-{payload.get('start_date')}"
            attempt = len(list(log_dir.glob(f"{request_key}-*.log")))
            (log_dir / f"{request_key}-{uuid.uuid4().hex}.log").write_text(
                json.dumps(entry)
            )
            status = statuses[attempt] if attempt < len(statuses) else 200
            if status is None:
                raise TimeoutError
            records = [{"user_id": request_key, "total_value": 25.5}]
            body = {"checkout_users": records} if "getAll" in request_key else records
            content = io.BytesIO(json.dumps(body).encode())
            response = urllib.response.addinfourl(content, {}, request.full_url, status)
            response.msg = ""
            return response

    return lambda: urllib.request.build_opener(
        urllib.request.ProxyHandler({}), StubHandler
    )


def make_stub_opener_factory(body: bytes, n_truncated: int = 0):
    """Return a factory for stub openers that always respond with ``body``.

    Each opener's first ``n_truncated`` responses end halfway, simulating a dropped connection.
    """

    class StubHandler(urllib.request.HTTPHandler):
        n_answers = 0

        def http_open(self, request):
            self.n_answers += 1
            sent = body[: len(body) // 2] if self.n_answers <= n_truncated else body
            stream = io.BytesIO(
                b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(body) + sent
            )
            response = http.client.HTTPResponse(
                SimpleNamespace(makefile=lambda _: stream)
            )
            response.begin()
            return response

    return lambda: urllib.request.build_opener(
        urllib.request.ProxyHandler({}), StubHandler
    )


def read_logged_requests(log_dir: Path) -> list[dict]:
    return [json.loads(file.read_text()) for file in sorted(log_dir.glob("*.log"))]
