"""S3-compatible storage configuration, shared by Spark's readers and executor-side object transfers."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tarnhouse.storage.folders import get_hadoop_conf


@dataclass(frozen=True)
class S3Credentials:
    """Endpoint and credentials for the object store. Not needed if the cluster already sets `fs.s3a.*`."""

    endpoint: str
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)
    use_tls: bool = True

    def apply(self, spark: SparkSession) -> None:
        """Configure the session to use this store for `s3a://` URIs."""
        hadoop_conf = get_hadoop_conf(spark)
        hadoop_conf.set("fs.s3a.endpoint", self.endpoint)
        hadoop_conf.set("fs.s3a.access.key", self.access_key)
        hadoop_conf.set("fs.s3a.secret.key", self.secret_key)
        hadoop_conf.setBoolean("fs.s3a.connection.ssl.enabled", self.use_tls)
        hadoop_conf.setBoolean("fs.s3a.path.style.access", True)


def get_arrow_options(spark: SparkSession) -> dict[str, str]:
    """Convert the session's S3A settings to arguments for Arrow's S3 client."""
    hadoop_conf = get_hadoop_conf(spark)
    options = {
        "endpoint_override": hadoop_conf.get("fs.s3a.endpoint"),
        "region": hadoop_conf.get("fs.s3a.endpoint.region"),
        "access_key": hadoop_conf.get("fs.s3a.access.key"),
        "secret_key": hadoop_conf.get("fs.s3a.secret.key"),
        "session_token": hadoop_conf.get("fs.s3a.session.token"),
        "scheme": (
            "https"
            if hadoop_conf.getBoolean("fs.s3a.connection.ssl.enabled", True)
            else "http"
        ),
    }
    return {name: value for name, value in options.items() if value}
