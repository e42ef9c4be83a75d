"""The named analyses, grouped by theme:

* ``exploration``    dimension members and date ranges
* ``measures``       single measures, magnitude breakdowns and rankings
* ``trends``         monthly trends, running totals, period comparisons
* ``performance``    cost bands and customer segments
* ``part_to_whole``  shares of total and the customer and product reports
* ``warehouse``      CSV loads, refreshes, views, inventory and profiles
* ``approx``         sketch-based distinct counts
* ``behaviour``      order value bands, shipping punctuality, customer cohorts
* ``deliveries``     merging new files, record versions, file audit, guarded reload
* ``marts``          the wide sales table and the sales cube
* ``baskets``        products that share orders, recommendations
* ``drivers``        margins, causes of yearly change, unusual days
* ``customers``      recency, frequency and value scores, chance of return
* ``forecast``       monthly sales per category for the coming year
* ``runs``           whole analysis suites as scheduled jobs
"""
