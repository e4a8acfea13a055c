"""Column-expression building blocks shared by the operators (JVM-side only)."""

from .columns import *
