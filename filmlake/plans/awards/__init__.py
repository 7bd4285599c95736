"""The awards import: stage the CSV feed, then insert new categories and nominations."""
