"""User-defined functions (UDFs) for SQL steps. Re-registering a name replaces the function, regardless of its type."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tailrace.functions.columns import quoted
from tailrace.session import pickle_by_value


@dataclass(frozen=True)
class SqlFunction:
    """A SQL expression over ``parameters`` such as ``amount decimal(18,4)``. Spark inlines it, so it is fastest."""

    name: str
    parameters: str
    returns: str
    body: str

    def register(self, spark: SparkSession) -> None:
        signature = f"{quoted(self.name)}({self.parameters}) RETURNS {self.returns}"
        # Drop first, because OR REPLACE cannot replace a non-SQL function.
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {quoted(self.name)}")
        spark.sql(f"CREATE TEMPORARY FUNCTION {signature} RETURN {self.body}")


@dataclass(frozen=True)
class PythonFunction:
    """A Python UDF that transfers data in Arrow batches.

    A vectorized function takes and returns ``pyarrow.Array`` and is called once per batch. A
    non-vectorized function is called once per row.
    """

    name: str
    function: Callable
    returns: str
    vectorized: bool = False

    def register(self, spark: SparkSession) -> None:
        func = pickle_by_value(self.function)
        udf = (
            arrow_udf(func, self.returns)
            if self.vectorized
            else F.udf(func, self.returns, useArrow=True)
        )
        spark.udf.register(self.name, udf)


@dataclass(frozen=True)
class JavaFunction:
    """A class on the session's classpath that implements one of Spark's UDF interfaces."""

    name: str
    class_name: str
    returns: str

    def register(self, spark: SparkSession) -> None:
        spark.udf.registerJavaFunction(self.name, self.class_name, self.returns)


UserFunction = SqlFunction | PythonFunction | JavaFunction
