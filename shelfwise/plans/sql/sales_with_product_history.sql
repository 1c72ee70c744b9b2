-- Each clean event with the latest product revision made by then.
SELECT OrderID, CustomerID, ProductID, InteractionType, Quantity, PriceAtPurchase, EventTime, ProductName, Category,
       Brand, MRP, Price, DiscountPercent, Stock, Rating, ReviewsCount, LastUpdated
FROM (
  SELECT s.OrderID, s.CustomerID, s.ProductID, s.InteractionType, s.Quantity, s.PriceAtPurchase, s.EventTime,
         r.ProductName, r.Category, r.Brand, r.MRP, r.Price, r.DiscountPercent, r.Stock, r.Rating, r.ReviewsCount,
         r.LastUpdated,
         row_number() OVER (
           PARTITION BY s.OrderID, s.ProductID, s.InteractionType, s.EventTime
           ORDER BY r.LastUpdated DESC NULLS LAST, r.source_file DESC NULLS LAST, r.ProductName ASC NULLS LAST,
                    r.Category ASC NULLS LAST, r.Brand ASC NULLS LAST, r.AvailableColors ASC NULLS LAST,
                    r.AvailableSizes ASC NULLS LAST, r.AvailableStorage ASC NULLS LAST, r.MRP ASC NULLS LAST,
                    r.Price ASC NULLS LAST, r.DiscountPercent ASC NULLS LAST, r.Stock ASC NULLS LAST,
                    r.Rating ASC NULLS LAST, r.ReviewsCount ASC NULLS LAST) AS rn
  FROM sales_dedup s
  LEFT JOIN products_clean r ON r.ProductID = s.ProductID AND (r.LastUpdated IS NULL OR r.LastUpdated <= s.EventTime)
) WHERE rn = 1
