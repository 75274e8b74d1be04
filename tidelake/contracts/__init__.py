from .model import Contract, Field, Reference, parents_first
from . import logistics

__all__ = ["Contract", "Field", "Reference", "parents_first", "logistics"]
