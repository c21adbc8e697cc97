"""Running counts kept current from files arriving in a folder: reviews per product
(``review_counts``) and uses per tag and owner (``tag_counts``), restartable from
their checkpoints without loss or double counting (``counting``)."""
