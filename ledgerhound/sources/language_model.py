"""A client for a hosted LLM that accepts chat messages as JSON over HTTP."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.request import Request, urlopen


@dataclass(frozen=True)
class ChatEndpoint:
    """A callable that sends a prompt and returns the raw response body, or JSON with an ``error`` key on failure.

    ``headers`` holds the credentials, and ``request_fields`` holds any extra payload fields, such as a model name.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    request_fields: Mapping[str, object] = field(default_factory=dict)
    max_tokens: int = 1_500
    temperature: float = 0.5
    timeout_seconds: float = 120

    def __call__(self, prompt: str) -> str:
        payload = {
            "messages": [{"role": "user", "content": prompt}],
            "max_tokens": self.max_tokens,
            "temperature": self.temperature,
            **self.request_fields,
        }
        request = Request(
            self.url,
            json.dumps(payload).encode(),
            {"Content-Type": "application/json", **self.headers},
        )
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.read().decode("utf-8", errors="replace")
        except OSError as error:
            return json.dumps({"error": str(error)})
