"""Limit the driver's memory usage in long-running pipelines."""

from time import monotonic
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import SparkSession

from meterhouse.session import is_local

# Minimum interval between memory releases, as a multiple of how long the last release took.
_WORK_TO_RELEASE_RATIO = 15
_next_release_time: WeakKeyDictionary[SparkContext, float] = WeakKeyDictionary()


def release_memory_if_due(spark: SparkSession) -> None:
    """Return unused driver JVM memory to the OS, unless the last release was too recent.

    The JVM tends to grow its heap rather than garbage-collect the plans, broadcasts and results of
    finished steps, and retains the native memory used to compile them. Does nothing in local mode,
    where tasks need the same heap.
    """
    start_time = monotonic()
    if is_local(spark) or start_time < _next_release_time.get(
        spark.sparkContext, start_time
    ):
        return
    spark._jvm.java.lang.System.gc()
    _trim_native_heap(spark)
    end_time = monotonic()
    _next_release_time[spark.sparkContext] = end_time + _WORK_TO_RELEASE_RATIO * (
        end_time - start_time
    )


def _trim_native_heap(spark: SparkSession) -> bool:
    """Free unused native memory, and return whether the JVM supports doing so."""
    java_lang = spark._jvm.java.lang
    new_array = spark.sparkContext._gateway.new_array
    invoke_args = new_array(java_lang.Object, 4)
    invoke_args[0] = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Look up the method on the interface, because the implementing class is not accessible to Py4J.
    methods = java_lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            java_lang.management.ManagementFactory.getPlatformMBeanServer(), invoke_args
        )
    except Py4JError:
        return False
    return True
