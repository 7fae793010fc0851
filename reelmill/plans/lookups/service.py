"""HTTP client for the detail service."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reelmill.plans.lookups.ledger import MIN_CALL_INTERVAL
from reelmill.plans.replies.reading import parse_replies, reply_status
from reelmill.sources.web import (
    HttpResponse,
    RequestExecutor,
    Transport,
    generate_base_ingestion_id,
    http_get,
    execute_rate_limited_requests,
)

URL_ENV_VAR = "REELMILL_DETAIL_URL"
API_KEY_ENV_PREFIX = "REELMILL_API_KEY_"


@dataclass(frozen=True)
class DetailService:
    """API client with per-account keys and a URL template with ``{title_id}`` and ``{api_key}`` placeholders.

    API keys are substituted inside the task that makes the call, so they never appear in a table or a query plan.
    If ``accounts`` is not set, the accounts in the ledger are used.
    """

    url_template: str
    api_key: Callable[[int], str] = field(repr=False)
    transport: Transport = http_get
    accounts: Sequence[int] | None = None
    caller: RequestExecutor = execute_rate_limited_requests

    @classmethod
    def from_environment(cls) -> "DetailService":
        """Read the URL from ``REELMILL_DETAIL_URL`` and the accounts and keys from ``REELMILL_API_KEY_<account>``."""
        api_keys = {
            int(name.removeprefix(API_KEY_ENV_PREFIX)): key
            for name, key in os.environ.items()
            if name.startswith(API_KEY_ENV_PREFIX)
        }
        if not api_keys:
            raise KeyError(
                f"set {API_KEY_ENV_PREFIX}<account> for at least one account"
            )
        return cls(os.environ[URL_ENV_VAR], api_keys.get, accounts=list(api_keys))

    def ask(self, request: dict) -> HttpResponse:
        """Fetch details for the request's ``title_id`` using the API key of its ``account_id``."""
        title_id = quote(request["title_id"], safe="")
        api_key = quote(self.api_key(request["account_id"]), safe="")
        return self.transport(
            self.url_template.format(title_id=title_id, api_key=api_key)
        )


def call_service(assignments: DataFrame, service: DetailService) -> DataFrame:
    """Fetch each assigned id within the rate limit. Each output row serves as both a reply and a ledger entry."""
    # Reset ``caller``: it may reference tables, which cannot be serialised to the executors along with ``ask``.
    send_request = replace(service, caller=execute_rate_limited_requests).ask
    responses = service.caller(
        assignments,
        "account_id",
        "position",
        send_request,
        MIN_CALL_INTERVAL.total_seconds(),
    )
    return parse_replies(responses.withColumnRenamed("text", "body")).select(
        (col("position") + generate_base_ingestion_id()).alias("response_id"),
        "title_id",
        col("called_at").alias("fetched_at"),
        "body",
        "account_id",
        "http_status",
        when(col("http_status").isNull(), "missing")
        .otherwise(reply_status())
        .alias("status"),
    )
