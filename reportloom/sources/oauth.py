"""Sign GET requests with OAuth 1.0a and HMAC-SHA256 (RFC 5849)."""

import base64
import hmac
import os
import re
import secrets
import time
from collections.abc import Mapping
from dataclasses import dataclass, fields
from urllib.parse import parse_qsl, quote, urlsplit

_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
_UNRESERVED = re.compile(r"[A-Za-z0-9._~-]*")


class MissingCredentialsError(RuntimeError):
    """Raised when a credential is missing from the environment. The message lists variable names, never values."""


@dataclass(frozen=True, repr=False)
class Credentials:
    """OAuth credentials for one ERP account. The generated ``repr`` is disabled to keep secrets out of logs."""

    account_id: str
    consumer_key: str
    consumer_secret: str
    token_id: str
    token_secret: str


def credentials_from_environment(tenant_id: int) -> Credentials:
    """Read ``ACCOUNT_ID``, ``CONSUMER_KEY``, ``CONSUMER_SECRET``, ``TOKEN_ID`` and ``TOKEN_SECRET``.

    With multiple accounts, each tenant has its own five variables, such as ``TENANT_7_ACCOUNT_ID``. The
    unprefixed names are then ignored, so one tenant's reports cannot be fetched from another's account.
    """
    is_multi_tenant = any(
        name.startswith("TENANT_") and name.endswith("_ACCOUNT_ID")
        for name in os.environ
    )
    prefix = f"TENANT_{tenant_id}_" if is_multi_tenant else ""
    env_vars = [prefix + field.name.upper() for field in fields(Credentials)]
    if missing := [name for name in env_vars if not os.environ.get(name)]:
        raise MissingCredentialsError(f"credentials are not set: {', '.join(missing)}")
    return Credentials(*(os.environ[name] for name in env_vars))


def signature_base(url: str, parameters: Mapping[str, str]) -> str:
    """Build the signature base string: the method, normalised URL and all parameters, including those in ``url``."""
    parts = urlsplit(url)
    host = parts.netloc.lower().removesuffix(_DEFAULT_PORTS.get(parts.scheme, ""))
    pairs = [
        *(parse_qsl(parts.query, keep_blank_values=True) if parts.query else ()),
        *parameters.items(),
    ]
    query = "&".join(map("=".join, sorted(_encode_pairs(pairs))))
    # Percent-encode the query a second time. These are the only reserved characters it can still contain.
    query = query.replace("%", "%25").replace("&", "%26").replace("=", "%3D")
    return "&".join(
        ("GET", _percent_encode(f"{parts.scheme}://{host}{parts.path or '/'}"), query)
    )


def authorization_header(
    url: str, parameters: Mapping[str, str], credentials: Credentials
) -> str:
    """Build the ``Authorization`` header for one request, with a fresh nonce and timestamp."""
    oauth_params = {
        "oauth_consumer_key": credentials.consumer_key,
        "oauth_token": credentials.token_id,
        "oauth_signature_method": "HMAC-SHA256",
        "oauth_timestamp": str(int(time.time())),
        "oauth_nonce": secrets.token_hex(16),
        "oauth_version": "1.0",
    }
    signing_key = f"{_percent_encode(credentials.consumer_secret)}&{_percent_encode(credentials.token_secret)}"
    digest = hmac.digest(
        signing_key.encode(),
        signature_base(url, {**parameters, **oauth_params}).encode(),
        "sha256",
    )
    signature = (
        base64.b64encode(digest)
        .decode()
        .replace("+", "%2B")
        .replace("/", "%2F")
        .replace("=", "%3D")
    )
    header_params = [
        *_encode_pairs([("realm", credentials.account_id), *oauth_params.items()]),
        ("oauth_signature", signature),
    ]
    return "OAuth " + ",".join([f'{name}="{value}"' for name, value in header_params])


def _encode_pairs(pairs: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Percent-encode names and values. They rarely need escaping, so a single regex check provides a fast path."""
    if _UNRESERVED.fullmatch("".join(map("".join, pairs))):
        return pairs
    return [(_percent_encode(name), _percent_encode(value)) for name, value in pairs]


def _percent_encode(text: str) -> str:
    return text if _UNRESERVED.fullmatch(text) else quote(text, safe="")
