"""Jobs for sales line items (``date``, ``product``, ``category``, ``quantity``, ``price``)."""
