"""Column expressions."""
from panelfx.functions.columns import *
